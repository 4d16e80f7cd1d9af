-- Each row of `outgoing` with its canonical message.
WITH spelled AS (
    SELECT *, list_transform([value, value_threshold], lambda x: CASE
        WHEN isnan(x) THEN '"NaN"'
        WHEN isinf(x) THEN if(x > 0, '"Infinity"', '"-Infinity"')
        WHEN x = 0 OR abs(x) >= 0.001 AND abs(x) < 1e7 THEN x::VARCHAR
        ELSE regexp_replace(
            list_filter([printf('%.' || places || 'e', x) FOR places IN range(1, 17)],
                        lambda text: text::DOUBLE = x)[1],
            'e\+?(-?)0*', 'E\1') END) AS numbers
    FROM outgoing)
SELECT *, printf(
    '{"stationId":%d,"dataPointId":%d,"alarmId":%d,"eventTime":%s,"value":%s,"valueThreshold":%s,"active":%s}',
    station_id, datapoint_id, alarm_id, coalesce(strftime(event_time, '"%Y-%m-%d %H:%M:%S UTC"'), 'null'),
    numbers[1], numbers[2], is_active::VARCHAR) AS message
FROM spelled
