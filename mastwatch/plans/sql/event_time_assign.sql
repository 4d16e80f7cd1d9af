SELECT seq, last_value(event_time IGNORE NULLS) OVER (ORDER BY seq) AS assigned_time,
    CASE WHEN event_time IS NOT NULL THEN 'own' WHEN assigned_time IS NOT NULL THEN 'previous'
        ELSE 'none' END AS time_source
FROM $alarms
