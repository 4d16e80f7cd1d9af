SELECT window_start, window_end, datapoint_id, station_id, alarm_id, sum(value) AS value_sum
FROM $timed_alarms GROUP BY ALL
