SELECT event_time::DATE AS day, station_id, datapoint_id, count(*) AS failures, count(*) > 3 AS repeated
FROM $alarms
WHERE is_failure
GROUP BY ALL
