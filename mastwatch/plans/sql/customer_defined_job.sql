WITH arrivals AS (
    SELECT *, 0 AS stream, 5 AS n, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start
    FROM $decoded_messages
    WHERE channel = 'humidity.queue' AND status = 'ok')
SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, station_id,
    count(*) AS alarm_count, max(value) FILTER (isfinite(value)) AS max_value
FROM $last_n_watermark
WHERE watermark IS NULL OR watermark < hour_start + INTERVAL 90 MINUTE
GROUP BY hour_start, station_id
