SELECT kind, datapoint_id, station_id, alarm_id, time_bucket(INTERVAL 1 HOUR, window_start) AS bucket_start,
    seq, window_start, alarm_count
FROM $results
WHERE alarm_count > 5
QUALIFY seq = min(seq) OVER (PARTITION BY kind, datapoint_id, station_id, alarm_id, bucket_start)
