WITH gaps AS (
    SELECT *, epoch(event_time - lag(event_time)
        OVER (PARTITION BY station_id, datapoint_id ORDER BY event_time)) AS gap
    FROM $alarms
    WHERE is_failure)
SELECT station_id, datapoint_id, count(*) AS failures, min(event_time) AS first_failure,
    max(event_time) AS last_failure, avg(gap) AS mean_gap_seconds
FROM gaps
GROUP BY ALL
