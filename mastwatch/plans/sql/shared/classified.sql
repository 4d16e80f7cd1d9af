-- Each row of `proposals` with the latest proposal before it, and its status under that watermark.
SELECT * EXCLUDE (verdict), verdict AS status
FROM (
    SELECT COLUMNS(lambda name: name <> 'status'),
        max(proposal) OVER earlier AS watermark,
        CASE WHEN watermark >= window_end + INTERVAL 15 MINUTE THEN 'too_late'
             WHEN watermark >= window_end THEN 'late_allowed' ELSE 'on_time' END AS verdict
    FROM proposals
    WINDOW earlier AS (PARTITION BY stream ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
