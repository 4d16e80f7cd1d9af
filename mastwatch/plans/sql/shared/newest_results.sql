SELECT *, count(*) OVER result AS versions
FROM $results
WINDOW result AS (PARTITION BY kind, window_start, datapoint_id, station_id, alarm_id)
QUALIFY seq = max(seq) OVER result
