WITH recent AS (
    SELECT station_id, is_failure, bool_or(breach = 'low') OVER last_hour AS low,
        bool_or(breach = 'high') OVER last_hour AS high
    FROM $timed_alarms
    WINDOW last_hour AS (PARTITION BY station_id ORDER BY event_time RANGE INTERVAL 1 HOUR PRECEDING))
SELECT station_id, count(*) AS failures, count(*) FILTER (low) AS after_low, count(*) FILTER (high) AS after_high,
    count(*) FILTER (low OR high) AS after_any, after_any / failures AS preceded_share
FROM recent
WHERE is_failure
GROUP BY station_id
