WITH arrivals AS (SELECT *, 0 AS stream, 5 AS n FROM $timed_alarms)
SELECT datapoint_id, count(*) AS records, count(*) FILTER (status = 'on_time') AS on_time,
    count(*) FILTER (status = 'late_allowed') AS late_allowed, count(*) FILTER (status = 'too_late') AS too_late,
    count(*) FILTER (status IS NULL) AS missing_time, too_late / nullif(count(status), 0) AS too_late_share
FROM alarm_records LEFT JOIN (SELECT seq, status FROM $last_n_watermark) USING (seq)
GROUP BY datapoint_id
