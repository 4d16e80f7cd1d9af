WITH arrivals AS (SELECT *, kind AS stream FROM $timed_alarms JOIN $jobs USING (kind)),
trials AS (
    SELECT *, watermark >= window_end + to_minutes(lateness_minutes) AS lost
    FROM $last_n_watermark, unnest([0, 5, 15, 30, 60, 240, 1440]) AS settings(lateness_minutes))
SELECT kind, lateness_minutes, count(*) AS records, count(*) FILTER (lost) AS too_late,
    too_late / records AS too_late_share,
    count(DISTINCT (window_start, datapoint_id, station_id, alarm_id)) FILTER (lost) AS incomplete_windows
FROM trials
GROUP BY kind, lateness_minutes
