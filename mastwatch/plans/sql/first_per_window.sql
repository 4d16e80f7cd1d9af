SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id, seq, alarm_count
FROM $results
QUALIFY seq = min(seq) OVER (PARTITION BY kind, window_start, datapoint_id, station_id, alarm_id)
