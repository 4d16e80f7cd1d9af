SELECT exchange, coalesce(channel, 'unrouted') AS channel, count(*) AS records, count(DISTINCT station_id) AS stations,
    min(seq) AS first_seq, max(seq) AS last_seq
FROM $alarms LEFT JOIN (SELECT DISTINCT * FROM channel_bindings) USING (exchange, routing_key)
GROUP BY ALL
