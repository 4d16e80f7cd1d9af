WITH seconds AS (
    SELECT channel, date_trunc('second', make_timestamp(epoch_us(received_at))) AS moment, count(*) AS n
    FROM alarm_messages
    GROUP BY ALL)
SELECT channel, date_trunc('minute', moment) AS minute_start, sum(n)::BIGINT AS messages, sum(n) / 60 AS per_second,
    max(n) AS peak_per_second
FROM seconds
GROUP BY ALL
