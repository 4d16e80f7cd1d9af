WITH timed AS MATERIALIZED (FROM $classified_messages),
fates AS (
    SELECT channel, seq, received_at, status, proposal FROM timed
    UNION ALL
    SELECT channel, seq, received_at, status, NULL FROM $decoded_messages JOIN $jobs USING (channel) WHERE status <> 'ok'),
hours AS MATERIALIZED (
    SELECT channel, time_bucket(INTERVAL 1 HOUR, make_timestamp(epoch_us(received_at))) AS hour_start,
        count(*) AS messages, count(*) / 3600 AS per_second,
        count(*) FILTER (status = 'on_time') AS on_time, count(*) FILTER (status = 'late_allowed') AS late_allowed,
        count(*) FILTER (status = 'too_late') AS too_late, count(*) FILTER (status = 'missing_time') AS missing_time,
        count(*) FILTER (status = 'malformed') AS malformed, max(reached) AS watermark, max(seq) AS last_seq
    FROM (SELECT *, max(proposal) OVER (PARTITION BY channel ORDER BY seq) AS reached FROM fates)
    GROUP BY ALL),
windows AS (
    SELECT channel AS holder, min(seq) AS opened, window_end + INTERVAL 15 MINUTE AS expiry
    FROM timed GROUP BY channel, window_end, datapoint_id, station_id, alarm_id)
SELECT hours.* EXCLUDE (last_seq), count(opened) AS held_windows
FROM hours LEFT JOIN windows ON holder = channel AND opened <= last_seq AND expiry > watermark
GROUP BY ALL
