WITH proposals AS (
    SELECT *, 0 AS stream, min(event_time) OVER (ORDER BY seq ROWS 4 PRECEDING) AS proposal FROM $timed_alarms)
SELECT seq, watermark, status FROM $classified
