WITH proposals AS (SELECT *, kind AS stream, event_time AS proposal FROM $timed_alarms WHERE kind IS NOT NULL)
SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id,
    count(*) FILTER (status <> 'too_late') AS live_count, count(*) FILTER (status = 'too_late') AS backfilled_count,
    count(*) AS alarm_count
FROM $classified
GROUP BY ALL
