WITH RECURSIVE critical AS MATERIALIZED (
    SELECT *, lag(seq) OVER (PARTITION BY kind, datapoint_id, station_id, alarm_id ORDER BY window_start) AS previous
    FROM $newest_results
    WHERE alarm_count > 5),
walk AS (
    SELECT seq, seq AS alert, window_start AS alerted_at FROM critical WHERE previous IS NULL
    UNION ALL
    SELECT step.seq,
        if(window_start >= alerted_at + INTERVAL 1 HOUR, step.seq, alert),
        if(window_start >= alerted_at + INTERVAL 1 HOUR, window_start, alerted_at)
    FROM walk JOIN critical AS step ON step.previous = walk.seq)
SELECT kind, datapoint_id, station_id, alarm_id, window_start, alarm_count, count(*) - 1 AS suppressed
FROM walk JOIN critical ON critical.seq = walk.alert
GROUP BY ALL
