-- Each row of `arrivals` with the watermark of its `stream`, which trails by `n` distinct times (at most 10).
WITH firsts AS (
    SELECT *, if(seq = min(seq) OVER (PARTITION BY stream, event_time), event_time, NULL) AS new_time FROM arrivals),
proposals AS (
    SELECT *, least(event_time, list_min((max(new_time, 9) OVER earlier)[:n - 1])) AS proposal
    FROM firsts
    WINDOW earlier AS (PARTITION BY stream ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
FROM $classified
