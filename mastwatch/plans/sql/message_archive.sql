WITH utc AS (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM alarm_messages)
SELECT seq, message_id, channel, received_at::DATE AS day, received_at, body FROM utc
