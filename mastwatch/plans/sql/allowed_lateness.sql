WITH proposals AS (SELECT *, 0 AS stream, event_time AS proposal FROM $timed_alarms),
classified AS $classified,
closers AS (
    SELECT window_start,
        min(min(seq)) OVER (ORDER BY window_start ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_by
    FROM proposals
    GROUP BY window_start)
SELECT window_start, window_end, datapoint_id, station_id, alarm_id, firing_no,
    CASE WHEN late_seq IS NOT NULL THEN 'late' WHEN closed_by IS NOT NULL THEN 'closed' ELSE 'flushed' END AS reason,
    coalesce(late_seq, closed_by) AS fired_at_seq, alarm_count
FROM $firings JOIN closers USING (window_start)
