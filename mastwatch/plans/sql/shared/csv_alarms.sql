-- The typed CSV records.
SELECT file_id, line_no, make_timestamp(epoch_us(modified_at)) AS modified_at,
    coalesce(any_value(as_bigint) FILTER (name = 'station_id'), 0) AS station_id,
    coalesce(any_value(as_int) FILTER (name = 'datapoint_id'), 0) AS datapoint_id,
    coalesce(any_value(as_int) FILTER (name = 'alarm_id'), 0) AS alarm_id,
    any_value(as_time) FILTER (name = 'event_time') AS event_time,
    coalesce(any_value(as_double) FILTER (name = 'value'), 0) AS value,
    coalesce(any_value(as_double) FILTER (name = 'valueThreshold'), 0) AS value_threshold,
    coalesce(any_value(as_flag) FILTER (name = 'isActive'), false) AS is_active,
    if(alarm_id = 303, 303, datapoint_id)::VARCHAR AS routing_key
FROM $csv_cells
GROUP BY file_id, modified_at, line_no
