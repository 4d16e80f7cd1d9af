WITH alarms AS $timed_alarms,
series AS (
    SELECT station_id, hour_start, count(*) FILTER (breach = 'low') AS low, count(*) FILTER (breach = 'high') AS high,
        count(*) FILTER (is_failure) AS failed
    FROM (SELECT DISTINCT station_id FROM alarms) CROSS JOIN (SELECT DISTINCT hour_start FROM alarms)
    LEFT JOIN alarms USING (station_id, hour_start)
    GROUP BY ALL)
SELECT station_id, count(*) AS hours,
    if(min(low) < max(low) AND min(failed) < max(failed), corr(low, failed), NULL) AS low_correlation,
    if(min(high) < max(high) AND min(failed) < max(failed), corr(high, failed), NULL) AS high_correlation
FROM series
GROUP BY station_id
