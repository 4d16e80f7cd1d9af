WITH history AS $newest_results,
of_keys AS (
    SELECT kind, datapoint_id, station_id, alarm_id, avg(alarm_count) + 3 * stddev_samp(alarm_count) AS key_limit
    FROM history
    GROUP BY ALL
    HAVING count(*) >= 20),
of_kinds AS (SELECT kind, avg(alarm_count) + 3 * stddev_samp(alarm_count) AS kind_limit FROM history GROUP BY ALL),
windows AS (
    SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id, count(*) AS alarm_count
    FROM $timed_alarms
    GROUP BY ALL)
SELECT windows.*, coalesce(key_limit, kind_limit) AS alert_limit, if(key_limit IS NULL, 'kind', 'key') AS basis
FROM windows JOIN of_kinds USING (kind) LEFT JOIN of_keys USING (kind, datapoint_id, station_id, alarm_id)
WHERE alarm_count - alert_limit > 0.000001
