WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT seq, window_start, datapoint_id, station_id, alarm_id, value, epoch(event_time) AS second,
        row_number() OVER so_far AS alarm_count, avg(value) OVER so_far AS mean_value, lag(seq) OVER so_far AS previous
    FROM $decoded_messages
    WHERE channel = 'power.grid.voltage.queue' AND status = 'ok' AND isfinite(value)
    WINDOW so_far AS (PARTITION BY window_start, datapoint_id, station_id, alarm_id ORDER BY seq)),
walk AS (
    SELECT seq, 0::DOUBLE AS delta, value AS old_value, second AS old_second FROM numbered WHERE previous IS NULL
    UNION ALL
    SELECT step.seq, abs(value - old_value) / greatest(abs(second - old_second), 1) AS rate,
        if(rate > 0.1::DOUBLE, value, old_value), if(rate > 0.1::DOUBLE, second, old_second)
    FROM walk JOIN numbered AS step ON step.previous = walk.seq)
SELECT seq, window_start, datapoint_id, station_id, alarm_id, delta, alarm_count, mean_value
FROM numbered JOIN walk USING (seq)
WHERE delta > 0.1::DOUBLE
