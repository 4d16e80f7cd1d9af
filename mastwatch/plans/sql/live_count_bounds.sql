-- The least and the most that a live count may be.
WITH proposals AS (SELECT *, 0 AS stream, event_time AS proposal FROM $timed_alarms)
SELECT window_start, window_end, datapoint_id, station_id, alarm_id,
    count(*) FILTER (status <> 'too_late') AS at_least, count(*) AS at_most
FROM $classified
GROUP BY ALL
