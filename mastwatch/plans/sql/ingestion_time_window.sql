WITH placed AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, coalesce(event_time, received_at)) AS start FROM $alarms)
SELECT start AS window_start, start + INTERVAL 10 MINUTE AS window_end, datapoint_id, station_id, alarm_id,
    count(*) AS alarm_count, count(*) FILTER (event_time IS NULL) AS stamped_count
FROM placed
GROUP BY start, datapoint_id, station_id, alarm_id
