WITH versions AS (
    SELECT *, 0 AS age FROM $results
    UNION ALL BY NAME
    SELECT *, 1 AS age FROM $decoded_results)
SELECT kind, window_start, window_end, datapoint_id, station_id, alarm_id, alarm_count,
    CASE WHEN age = 0 THEN 'kept' WHEN min(age) OVER result = 0 THEN 'updated' ELSE 'inserted' END AS origin
FROM versions
WINDOW result AS (PARTITION BY kind, window_start, datapoint_id, station_id, alarm_id)
QUALIFY row_number() OVER (result ORDER BY age DESC, seq DESC) = 1
