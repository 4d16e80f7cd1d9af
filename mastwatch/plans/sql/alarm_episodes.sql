WITH marked AS (
    SELECT *, first_value(if(is_active, NULL, {'time': event_time, 'seq': seq}) IGNORE NULLS) OVER (
        PARTITION BY datapoint_id, station_id, alarm_id ORDER BY event_time, seq
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS switch_off
    FROM $timed_alarms)
SELECT first(seq ORDER BY event_time, seq) AS start_seq, datapoint_id, station_id, alarm_id,
    min(event_time) AS start_time, switch_off.time AS end_time,
    date_sub('second', start_time, end_time) AS duration_seconds, count(*) AS active_rows
FROM marked
WHERE is_active
GROUP BY datapoint_id, station_id, alarm_id, switch_off
