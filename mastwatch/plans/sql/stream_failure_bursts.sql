WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY station_id ORDER BY event_time, seq) AS gap
    FROM $alarms
    WHERE is_failure),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
        OVER (PARTITION BY station_id ORDER BY event_time, seq) AS burst
    FROM gaps)
SELECT station_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS failures,
    count(DISTINCT datapoint_id) AS sensors
FROM numbered
GROUP BY station_id, burst
