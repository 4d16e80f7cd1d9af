WITH proposals AS (SELECT *, 0 AS stream, event_time - INTERVAL 5 MINUTE AS proposal FROM $timed_alarms)
SELECT window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count, sum(value) AS value_sum
FROM $classified
WHERE status <> 'too_late'
GROUP BY ALL
