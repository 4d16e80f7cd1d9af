-- Each alarm message with its status and its values.
WITH bodies AS (FROM alarm_messages),
fields AS $message_values,
texts AS (
    SELECT seq, if(name = 'isActive', 'active', name) AS name, text
    FROM fields
    QUALIFY name IS DISTINCT FROM 'isActive' OR count(text) FILTER (name = 'active') OVER (PARTITION BY seq) = 0),
alarms AS (
    SELECT seq,
        coalesce(any_value(as_bigint) FILTER (name = 'stationId'), 0) AS station_id,
        coalesce(any_value(as_int) FILTER (name = 'dataPointId'), 0) AS datapoint_id,
        coalesce(any_value(as_int) FILTER (name = 'alarmId'), 0) AS alarm_id,
        any_value(as_time) FILTER (name = 'eventTime') AS event_time,
        coalesce(any_value(as_double) FILTER (name = 'value'), 0) AS value,
        coalesce(any_value(as_double) FILTER (name = 'valueThreshold'), 0) AS value_threshold,
        coalesce(any_value(as_flag) FILTER (name = 'active'), false) AS is_active
    FROM $typed_texts
    GROUP BY seq
    HAVING NOT bool_or(text IS NOT NULL AND CASE
        WHEN name = 'stationId' THEN as_bigint IS NULL
        WHEN name IN ('dataPointId', 'alarmId') THEN as_int IS NULL
        WHEN name = 'eventTime' THEN as_time IS NULL
        WHEN name IN ('value', 'valueThreshold') THEN as_double IS NULL
        WHEN name = 'active' THEN as_flag IS NULL
        ELSE false END))
SELECT *,
    CASE WHEN station_id IS NULL THEN 'malformed' WHEN event_time IS NULL THEN 'missing_time' ELSE 'ok' END AS status,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, window_start + INTERVAL 10 MINUTE AS window_end
FROM alarm_messages LEFT JOIN alarms USING (seq)
