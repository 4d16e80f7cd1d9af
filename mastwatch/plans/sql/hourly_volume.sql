-- What the volume forecast learns from, and the week that it is tested on.
SELECT kind, hour_start, count(seq) AS actual
FROM $jobs CROSS JOIN range(TIMESTAMP '2024-02-05', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) AS hours(hour_start)
LEFT JOIN $alarms USING (kind, hour_start)
GROUP BY ALL
