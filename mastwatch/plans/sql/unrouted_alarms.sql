SELECT exchange, routing_key, seq, station_id, datapoint_id, alarm_id, event_time, value, value_threshold, is_active,
    received_at
FROM $alarms ANTI JOIN channel_bindings USING (exchange, routing_key)
