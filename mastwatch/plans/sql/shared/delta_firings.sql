-- The rows of `measured` that move more than 5 from the value that their window remembers.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT seq, window_start, datapoint_id, station_id, alarm_id, value,
        row_number() OVER so_far AS alarm_count, sum(value) OVER so_far AS value_sum, lag(seq) OVER so_far AS previous
    FROM measured
    WINDOW so_far AS (PARTITION BY window_start, datapoint_id, station_id, alarm_id ORDER BY seq)),
walk AS (
    SELECT seq, value AS remembered, false AS fires FROM numbered WHERE previous IS NULL
    UNION ALL
    SELECT step.seq, if(abs(value - remembered) > 5, value, remembered), abs(value - remembered) > 5
    FROM walk JOIN numbered AS step ON step.previous = walk.seq)
SELECT numbered.* EXCLUDE (previous) FROM numbered JOIN walk USING (seq) WHERE fires
