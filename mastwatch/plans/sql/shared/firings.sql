-- The results of the rows of `classified`: each window's on-time count, then a correction per late row.
WITH steps AS (
    SELECT stream, window_start, window_end, datapoint_id, station_id, alarm_id,
        if(status = 'late_allowed', seq, NULL) AS late_seq, count(*) AS alarms
    FROM classified
    WHERE status <> 'too_late'
    GROUP BY ALL)
SELECT * EXCLUDE (alarms), row_number() OVER so_far AS firing_no, (sum(alarms) OVER so_far)::BIGINT AS alarm_count
FROM steps
WINDOW so_far AS (PARTITION BY stream, window_start, datapoint_id, station_id, alarm_id ORDER BY late_seq NULLS FIRST)
