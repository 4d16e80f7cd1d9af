WITH stations AS (
    SELECT exchange, date_trunc('week', event_time)::DATE AS week_start, station_id,
        count(*) AS failures, count(DISTINCT datapoint_id) AS sensors
    FROM $alarms
    WHERE is_failure
    GROUP BY ALL)
SELECT exchange, week_start, (row_number()
    OVER (customer_week ORDER BY failures DESC, station_id))::INT AS station_rank,
    station_id, failures, sensors, failures / sum(failures) OVER customer_week AS share
FROM stations
WINDOW customer_week AS (PARTITION BY exchange, week_start)
QUALIFY station_rank <= 10
