SELECT datapoint_id, station_id, alarm_id, seq, event_time, is_active,
    max(event_time) FILTER (is_active) OVER alarm AS last_active_time
FROM $timed_alarms
WINDOW alarm AS (PARTITION BY datapoint_id, station_id, alarm_id)
QUALIFY row_number() OVER (alarm ORDER BY event_time DESC, seq DESC) = 1
