WITH outgoing AS (FROM $classified_messages WHERE status = 'too_late')
SELECT seq, channel, watermark, message FROM $encoded_alarms
