WITH clocked AS (
    SELECT channel, time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(received_at))) AS clock,
        datapoint_id, station_id, alarm_id
    FROM $decoded_messages SEMI JOIN $jobs USING (channel)
    WHERE status <> 'malformed')
SELECT channel, clock AS window_start, clock + INTERVAL 10 MINUTE AS window_end, datapoint_id, station_id, alarm_id,
    count(*) AS alarm_count
FROM clocked
GROUP BY ALL
