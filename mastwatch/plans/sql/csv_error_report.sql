SELECT file_id, name AS column_name, count(*) AS records, count(*) FILTER (text IS NULL) AS empty_cells,
    count(text) FILTER (CASE
        WHEN name = 'station_id' THEN as_bigint IS NULL
        WHEN name IN ('datapoint_id', 'alarm_id') THEN as_int IS NULL
        WHEN name = 'event_time' THEN as_time IS NULL
        WHEN name = 'isActive' THEN as_flag IS NULL
        ELSE as_double IS NULL END) AS bad_cells
FROM $csv_cells
GROUP BY file_id, name
HAVING empty_cells + bad_cells > 0
