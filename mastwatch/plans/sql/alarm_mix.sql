-- What the station clusters are learned from.
WITH sorted AS (SELECT station_id, coalesce(kind, if(datapoint_id = 115, 'humidity', 'other')) AS category FROM $alarms)
SELECT station_id, avg((category = 'equipment')::INT) AS equipment_share, avg((category = 'grid')::INT) AS grid_share,
    avg((category = 'battery')::INT) AS battery_share, avg((category = 'humidity')::INT) AS humidity_share,
    avg((category = 'other')::INT) AS other_share
FROM sorted
GROUP BY station_id
