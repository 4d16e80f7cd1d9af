WITH records AS MATERIALIZED (
    WITH arrivals AS (
        SELECT *, kind AS stream, row_number() OVER (ORDER BY file_id, line_no) AS seq,
            time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end
        FROM $csv_alarms
        JOIN $jobs ON kind = CASE routing_key WHEN '303' THEN 'equipment' WHEN '121' THEN 'grid' WHEN '141' THEN 'battery' END
        WHERE event_time IS NOT NULL)
    FROM $last_n_watermark),
critical AS (
    SELECT datapoint_id, station_id, alarm_id, window_start FROM records WHERE status <> 'too_late'
    GROUP BY datapoint_id, station_id, alarm_id, window_start HAVING count(*) > 5),
alerted AS (
    SELECT datapoint_id, station_id, alarm_id, count(DISTINCT time_bucket(INTERVAL 1 HOUR, window_start)) AS alerts
    FROM critical GROUP BY ALL),
analyses AS (
    FROM (VALUES ('equipment', 'repeat_days', INTERVAL 1 DAY, 3), ('battery', 'hot_windows', INTERVAL 10 MINUTE, 5),
                 ('grid', 'hourly_totals', INTERVAL 1 HOUR, 0)) AS listed(kind, analysis, period, above))
SELECT kind, datapoint_id, station_id, alarm_id, analysis, time_bucket(period, event_time) AS period_start,
    count(*) AS alarm_count, count(*) FILTER (status = 'too_late') AS too_late_count, alerts
FROM records JOIN alerted USING (datapoint_id, station_id, alarm_id) JOIN analyses USING (kind)
GROUP BY ALL
HAVING count(*) > max(above)
