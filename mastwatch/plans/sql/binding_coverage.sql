WITH facts AS (
    SELECT exchange, routing_key, seq FROM $alarms
    UNION ALL BY NAME
    FROM channel_bindings)
SELECT exchange, routing_key, count(seq) AS records, count(DISTINCT channel) AS channels,
    CASE WHEN channels = 0 THEN 'unrouted' WHEN records = 0 THEN 'idle' ELSE 'routed' END AS status
FROM facts
GROUP BY exchange, routing_key
