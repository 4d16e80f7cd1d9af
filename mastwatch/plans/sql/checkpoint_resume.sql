SELECT channel, window_start, window_end, datapoint_id, station_id, alarm_id,
    count(*) AS results, max(alarm_count) AS alarm_count
FROM $published_counts
GROUP BY ALL
