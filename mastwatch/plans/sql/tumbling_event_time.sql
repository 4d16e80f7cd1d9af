SELECT seq, window_start, window_end, datapoint_id, station_id, alarm_id FROM $timed_alarms
