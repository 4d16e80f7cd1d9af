WITH proposals AS (SELECT *, 0 AS stream, event_time - INTERVAL 5 MINUTE AS proposal FROM $timed_alarms)
SELECT seq, watermark, status FROM $classified
