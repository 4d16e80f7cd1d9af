WITH routed AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start
    FROM $csv_alarms
    JOIN (SELECT DISTINCT routing_key, channel FROM channel_bindings WHERE exchange = 'alarms') USING (routing_key)
    SEMI JOIN $jobs USING (channel)
    WHERE event_time IS NOT NULL)
SELECT channel, window_start, window_start + INTERVAL 10 MINUTE AS window_end, datapoint_id, station_id, alarm_id,
    count(*) AS alarm_count
FROM routed
GROUP BY ALL
