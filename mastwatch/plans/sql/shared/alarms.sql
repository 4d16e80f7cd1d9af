-- The alarm records with their times in UTC, their window, and what each row means.
WITH utc AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time, make_timestamp(epoch_us(received_at)) AS received_at)
    FROM alarm_records)
SELECT *,
    time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
    if(alarm_id = 303, 303, datapoint_id)::VARCHAR AS routing_key,
    CASE routing_key WHEN '303' THEN 'equipment' WHEN '121' THEN 'grid' WHEN '141' THEN 'battery' END AS kind,
    alarm_id = 303 AND event_time IS NOT NULL AS is_failure,
    CASE WHEN kind = 'grid' AND event_time IS NOT NULL AND isfinite(value) AND isfinite(value_threshold)
              AND value_threshold <> 999999 AND value <> value_threshold
         THEN if(value < value_threshold, 'low', 'high') END AS breach
FROM utc
