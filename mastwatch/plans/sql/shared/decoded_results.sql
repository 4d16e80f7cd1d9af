-- The well-formed result messages.
WITH bodies AS (FROM result_messages),
texts AS (
    SELECT *, CASE name WHEN 'nrOfTimesEquipmentFailed' THEN 'equipment'
                        WHEN 'numberOfPowerGridVoltageOutrage' THEN 'grid'
                        WHEN 'numberOfTotalBatteryVoltageOutrage' THEN 'battery' END AS counts
    FROM $message_values
    WHERE text IS NOT NULL),
results AS (
    SELECT seq, any_value(counts) AS kind,
        any_value(as_time) FILTER (name = 'windowStart') AS window_start,
        any_value(as_time) FILTER (name = 'windowEnd') AS window_end,
        any_value(as_int) FILTER (name = 'datapointId') AS datapoint_id,
        any_value(as_bigint) FILTER (name = 'stationId') AS station_id,
        any_value(as_int) FILTER (name = 'alarmId') AS alarm_id,
        any_value(as_bigint) FILTER (counts IS NOT NULL) AS alarm_count
    FROM $typed_texts
    GROUP BY seq
    HAVING count(counts) = 1)
FROM results WHERE COLUMNS(*) IS NOT NULL
