FROM $alarms WHERE event_time IS NOT NULL
