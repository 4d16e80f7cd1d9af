SELECT file_id, coalesce(event_time, modified_at)::DATE AS day, count(*) AS records,
    count(*) FILTER (event_time IS NULL) AS stamped_records, modified_at AS ingested_at
FROM $csv_alarms
GROUP BY ALL
