SELECT DISTINCT seq, exchange, routing_key, channel FROM $alarms JOIN channel_bindings USING (exchange, routing_key)
