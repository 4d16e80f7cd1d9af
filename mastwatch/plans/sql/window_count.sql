SELECT window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM $timed_alarms GROUP BY ALL
