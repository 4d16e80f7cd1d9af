SELECT kind, window_start::DATE AS day, datapoint_id, station_id, alarm_id,
    sum(alarm_count)::BIGINT AS alarm_count, count(*) AS windows, max(alarm_count) AS peak_count
FROM $newest_results
GROUP BY ALL
