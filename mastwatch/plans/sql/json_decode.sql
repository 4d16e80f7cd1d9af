SELECT seq, status, station_id, datapoint_id, alarm_id, event_time, value, value_threshold, is_active
FROM $decoded_messages
