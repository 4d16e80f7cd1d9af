WITH outgoing AS $alarms
SELECT seq, message FROM $encoded_alarms
