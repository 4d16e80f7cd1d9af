WITH outgoing AS $alarms
SELECT seq, 'all.alarms' AS channel, message AS body FROM $encoded_alarms
