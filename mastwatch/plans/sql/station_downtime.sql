WITH faults AS (
    SELECT station_id, floor(epoch(event_time))::BIGINT AS began,
        lead(began, 1, 1 << 62::BIGINT) OVER (PARTITION BY station_id, datapoint_id ORDER BY began, seq) AS ended
    FROM $alarms
    WHERE is_failure
    QUALIFY is_active),
days AS (SELECT DISTINCT received_at::DATE AS day, epoch(day)::BIGINT AS midnight FROM $alarms),
clipped AS (
    SELECT DISTINCT station_id, day, greatest(began, midnight) AS since, least(ended, midnight + 86400) AS until
    FROM faults, days
    WHERE since < until),
opening AS (
    SELECT *, coalesce(since > max(until) OVER earlier, true) AS opens FROM clipped
    WINDOW earlier AS (PARTITION BY station_id, day ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
stretches AS (
    SELECT station_id, day, max(until) - min(since) AS seconds
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY station_id, day ORDER BY since, until) AS number FROM opening)
    GROUP BY station_id, day, number)
SELECT station_id, day, coalesce(sum(seconds), 0)::BIGINT AS down_seconds, count(seconds) AS outages,
    coalesce(max(seconds), 0) AS longest_seconds, 1 - down_seconds / 86400 AS availability
FROM (SELECT DISTINCT station_id FROM alarm_records) CROSS JOIN days LEFT JOIN stretches USING (station_id, day)
GROUP BY station_id, day
