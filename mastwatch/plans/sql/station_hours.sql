-- What the failure risk model learns from.
WITH hours AS (
    SELECT station_id, hour_start, count(*) FILTER (breach = 'low') AS low_count,
        count(*) FILTER (breach = 'high') AS high_count, count(*) FILTER (kind = 'battery') AS battery_count,
        count(*) FILTER (is_failure) AS failures
    FROM $timed_alarms
    GROUP BY ALL)
SELECT this.*, coalesce(next.failures > 0, false) AS failed_next, this.hour_start >= TIMESTAMP '2024-02-26' AS is_test
FROM hours AS this
LEFT JOIN hours AS next ON next.station_id = this.station_id AND next.hour_start = this.hour_start + INTERVAL 1 HOUR
