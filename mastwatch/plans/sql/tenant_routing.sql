WITH arrivals AS (
    SELECT *, (exchange, channel) AS stream,
        CASE channel WHEN 'equipment.failed.queue' THEN 10 WHEN 'total.battery.voltage.queue' THEN 3 ELSE 5 END AS n
    FROM $timed_alarms JOIN (SELECT DISTINCT * FROM channel_bindings) USING (exchange, routing_key))
SELECT exchange, channel, window_start, window_end, datapoint_id, station_id, alarm_id,
    count(*) FILTER (status <> 'too_late') AS alarm_count, count(*) FILTER (status = 'too_late') AS too_late_count
FROM $last_n_watermark
GROUP BY ALL
