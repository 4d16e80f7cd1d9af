-- Each row of `outgoing` with the canonical result message of its kind.
SELECT *, printf(
    '{"windowStart":"%s","windowEnd":"%s","datapointId":%d,"stationId":%d,"alarmId":%d,"%s":%d}',
    strftime(window_start, '%Y-%m-%d %H:%M:%S UTC'), strftime(window_end, '%Y-%m-%d %H:%M:%S UTC'),
    datapoint_id, station_id, alarm_id,
    CASE kind WHEN 'equipment' THEN 'nrOfTimesEquipmentFailed'
              WHEN 'grid' THEN 'numberOfPowerGridVoltageOutrage'
              WHEN 'battery' THEN 'numberOfTotalBatteryVoltageOutrage' END,
    alarm_count) AS message
FROM outgoing
