SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id, alarm_count, seq, stored_at, versions
FROM $newest_results
