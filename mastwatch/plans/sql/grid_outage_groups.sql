WITH RECURSIVE onsets AS (
    FROM (SELECT DISTINCT station_id, event_time FROM $alarms WHERE breach = 'low')
    QUALIFY coalesce(event_time - lag(event_time)
        OVER (PARTITION BY station_id ORDER BY event_time) > INTERVAL 10 MINUTE, true)),
linked AS (
    SELECT a.station_id, b.station_id AS other
    FROM onsets AS a JOIN onsets AS b ON a.event_time = b.event_time AND a.station_id <> b.station_id
    GROUP BY ALL
    HAVING count(*) >= 3),
reached AS (
    SELECT station_id, station_id AS member FROM onsets
    UNION
    SELECT reached.station_id, other FROM reached JOIN linked ON linked.station_id = member)
SELECT station_id, (SELECT count(*) FROM linked WHERE linked.station_id = reached.station_id) AS links,
    min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY station_id
