WITH placed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(back) AS start
    FROM $decoded_messages, range(10) AS slides(back)
    WHERE channel = 'equipment.failed.queue' AND status = 'ok')
SELECT start AS window_start, start + INTERVAL 10 MINUTE AS window_end, datapoint_id, station_id, alarm_id,
    count(*) AS alarm_count
FROM placed
GROUP BY start, datapoint_id, station_id, alarm_id
HAVING count(*) > 5
