SELECT hour_start AS window_start, hour_start + INTERVAL 1 HOUR AS window_end, station_id,
    avg(value) FILTER (breach = 'low') AS low_mean, avg(value) FILTER (breach = 'high') AS high_mean
FROM $alarms
WHERE breach IS NOT NULL
GROUP BY hour_start, station_id
