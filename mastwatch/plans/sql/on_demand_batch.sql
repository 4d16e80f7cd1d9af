WITH history AS (
    FROM $newest_results
    SEMI JOIN (FROM $decoded_results WHERE alarm_count > 5) USING (kind, datapoint_id, station_id, alarm_id)),
periods AS (
    SELECT kind, datapoint_id, station_id, alarm_id,
        CASE kind WHEN 'equipment' THEN 'repeat_days' WHEN 'battery' THEN 'hot_windows'
            ELSE 'hourly_totals' END AS analysis,
        CASE kind WHEN 'equipment' THEN time_bucket(INTERVAL 1 DAY, window_start)
                  WHEN 'battery' THEN window_start
                  ELSE time_bucket(INTERVAL 1 HOUR, window_start) END AS period_start,
        sum(alarm_count)::BIGINT AS alarm_count
    FROM history
    GROUP BY ALL)
FROM periods WHERE kind = 'grid' OR alarm_count > if(kind = 'equipment', 3, 5)
