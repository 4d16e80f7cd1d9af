SELECT seq, channel, message_id, body, count(*) OVER message AS deliveries,
    make_timestamp(epoch_us(max(received_at) OVER message)) AS last_received_at
FROM alarm_messages
WINDOW message AS (PARTITION BY channel, message_id, if(message_id IS NULL, seq, NULL))
QUALIFY seq = min(seq) OVER message
