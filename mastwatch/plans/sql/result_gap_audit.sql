WITH windows AS MATERIALIZED (
    SELECT kind, window_start, window_end FROM $results UNION SELECT kind, window_start, window_end FROM $decoded_results),
gaps AS (
    SELECT kind, max(window_end) OVER earlier AS gap_start, window_start AS gap_end
    FROM windows
    WHERE window_end > window_start
    WINDOW earlier AS (PARTITION BY kind ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY gap_start < gap_end)
SELECT gaps.*, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    count(DISTINCT window_start) AS other_windows
FROM gaps LEFT JOIN windows ON windows.kind <> gaps.kind AND window_start >= gap_start AND window_start < gap_end
GROUP BY ALL
