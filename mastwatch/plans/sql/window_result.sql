SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM $timed_alarms
WHERE kind IS NOT NULL
GROUP BY ALL
