WITH outgoing AS (
    FROM $csv_alarms
    LEFT JOIN (SELECT DISTINCT routing_key, channel FROM channel_bindings WHERE exchange = 'alarms')
        USING (routing_key))
SELECT file_id, routing_key, coalesce(channel, 'unrouted') AS channel, message FROM $encoded_alarms
