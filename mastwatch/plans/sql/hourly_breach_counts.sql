SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, station_id,
    count(*) FILTER (breach = 'low') AS low_count, count(*) FILTER (breach = 'high') AS high_count
FROM $alarms
WHERE breach IS NOT NULL
GROUP BY hour_start, station_id
