WITH placed AS (
    SELECT *, window_start - to_minutes(back) AS start FROM $alarms, range(0, 60, 10) AS slides(back) WHERE is_failure)
SELECT start AS window_start, start + INTERVAL 1 HOUR AS window_end, datapoint_id, station_id, alarm_id,
    count(*) AS alarm_count
FROM placed
GROUP BY start, datapoint_id, station_id, alarm_id
HAVING count(*) >= 5
