WITH offsets AS (
    SELECT station_id, epoch_us(received_at) - epoch_us(event_time) AS us,
        (us - (us % 1000 + 1000) % 1000) // 1000 AS ms
    FROM $timed_alarms)
SELECT station_id, count(*) AS records, min(ms) AS min_offset_ms,
    list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_offset_ms, max(ms) AS max_offset_ms,
    abs(median_offset_ms) > 600000 AS suspect
FROM offsets
GROUP BY station_id
