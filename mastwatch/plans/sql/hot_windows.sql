SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id, alarm_count
FROM $newest_results
WHERE kind IN ('equipment', 'battery') AND alarm_count > 5
