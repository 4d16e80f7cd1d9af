WITH days AS (
    SELECT *, window_start::DATE AS day,
        sum(alarm_count) FILTER (kind = 'equipment')
            OVER (PARTITION BY day, station_id, datapoint_id) AS sensor_failures
    FROM $newest_results)
SELECT day, station_id,
    sum(if(kind = 'equipment', alarm_count, 0))::BIGINT AS equipment_alarms,
    sum(if(kind = 'grid', alarm_count, 0))::BIGINT AS grid_alarms,
    sum(if(kind = 'battery', alarm_count, 0))::BIGINT AS battery_alarms,
    count(*) FILTER (kind IN ('equipment', 'battery') AND alarm_count > 5) AS hot_windows,
    count(DISTINCT datapoint_id) FILTER (sensor_failures > 3) AS repeat_sensors
FROM days
GROUP BY ALL
