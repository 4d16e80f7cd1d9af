SELECT file_id,
    any_value(text) FILTER (name = 'station_id') AS station_id,
    any_value(text) FILTER (name = 'datapoint_id') AS datapoint_id,
    any_value(text) FILTER (name = 'alarm_id') AS alarm_id,
    any_value(text) FILTER (name = 'event_time') AS event_time,
    any_value(text) FILTER (name = 'value') AS value,
    any_value(text) FILTER (name = 'valueThreshold') AS value_threshold,
    any_value(text) FILTER (name = 'isActive') AS is_active
FROM $csv_cells
GROUP BY file_id, line_no
