WITH versions AS (
    SELECT false AS is_message, seq, kind, window_start, datapoint_id, station_id, alarm_id, alarm_count FROM $newest_results
    UNION ALL
    SELECT true, seq, kind, window_start, datapoint_id, station_id, alarm_id, alarm_count FROM $decoded_results),
changes AS (
    SELECT * EXCLUDE (alarm_count), lag(alarm_count, 1, 0) OVER result AS old_count, alarm_count AS new_count,
        new_count - old_count AS count_change, window_start::DATE AS day
    FROM versions
    WINDOW result AS (PARTITION BY kind, window_start, datapoint_id, station_id, alarm_id ORDER BY is_message, seq))
SELECT * EXCLUDE (is_message),
    (sum(count_change) OVER (PARTITION BY kind, station_id, day ORDER BY is_message, seq))::BIGINT AS day_total
FROM changes
QUALIFY is_message AND count_change <> 0
