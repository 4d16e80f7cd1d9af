SELECT seq, exchange, routing_key FROM $alarms
