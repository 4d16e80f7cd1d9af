SELECT datapoint_id, station_id, alarm_id, count(*) AS alarm_count, count(*) FILTER (is_active) AS active_count,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM $alarms
GROUP BY ALL
