WITH alarms AS (FROM $decoded_messages WHERE status = 'ok'),
failures AS (FROM alarms WHERE channel = 'equipment.failed.queue'),
breaches AS (
    SELECT *, if(value < value_threshold, 'low', 'high') AS side
    FROM alarms
    WHERE channel = 'power.grid.voltage.queue' AND isfinite(value) AND isfinite(value_threshold)
      AND value <> value_threshold AND value_threshold <> 999999)
SELECT f.seq, f.station_id, f.event_time AS failure_time, b.seq AS breach_seq, b.event_time AS breach_time,
    b.side AS breach_side
FROM failures AS f
LEFT JOIN breaches AS b ON b.station_id = f.station_id
    AND b.event_time BETWEEN f.event_time - INTERVAL 1 HOUR AND f.event_time
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY b.event_time DESC, b.seq DESC) = 1
