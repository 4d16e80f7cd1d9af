WITH changes AS (
    SELECT *, alarm_count - lag(alarm_count) OVER (
        PARTITION BY kind, window_start, datapoint_id, station_id, alarm_id ORDER BY seq) AS change
    FROM $results)
SELECT kind, window_start, datapoint_id, station_id, alarm_id, count(*) AS versions,
    count(*) FILTER (change > 0) AS raised, count(*) FILTER (change = 0) AS repeated,
    count(*) FILTER (change < 0) AS lowered, arg_max(alarm_count, seq) AS newest_count, max(alarm_count) AS max_count
FROM changes
GROUP BY ALL
HAVING min(change) <= 0
