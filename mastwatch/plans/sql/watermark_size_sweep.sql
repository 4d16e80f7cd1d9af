WITH sizes(n) AS (VALUES (3), (5), (10)),
arrivals AS (SELECT *, n AS stream FROM $timed_alarms, sizes WHERE kind = 'equipment')
SELECT n AS last_n, count(*) FILTER (status = 'on_time') AS on_time,
    count(*) FILTER (status = 'late_allowed') AS late_allowed, count(*) FILTER (status = 'too_late') AS too_late,
    count(DISTINCT (window_start, datapoint_id, station_id,
        alarm_id)) FILTER (status = 'on_time') + late_allowed AS results
FROM sizes LEFT JOIN $last_n_watermark USING (n)
GROUP BY n
