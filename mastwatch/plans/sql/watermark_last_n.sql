WITH arrivals AS (SELECT *, 0 AS stream, 10 AS n FROM $timed_alarms)
SELECT seq, watermark, status FROM $last_n_watermark
