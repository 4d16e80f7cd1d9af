WITH sensors AS (SELECT datapoint_id, count(*) AS records FROM alarm_records GROUP BY ALL)
SELECT *, records / sum(records) OVER () AS share,
    (row_number() OVER (ORDER BY records DESC, datapoint_id))::INT AS sensor_rank,
    CASE WHEN sensor_rank > 3 THEN 'other.alert.messages.queue'
         WHEN datapoint_id = 121 THEN 'power.grid.voltage.queue'
         WHEN datapoint_id = 115 THEN 'humidity.queue'
         WHEN datapoint_id = 141 THEN 'total.battery.voltage.queue'
         ELSE 'sensor.' || datapoint_id || '.queue' END AS channel
FROM sensors
