WITH kept AS (
    FROM $decoded_messages SEMI JOIN $jobs USING (channel)
    QUALIFY message_id IS NULL OR seq = min(seq) OVER (PARTITION BY channel, message_id))
SELECT channel, window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
FROM kept
WHERE status = 'ok'
GROUP BY ALL
