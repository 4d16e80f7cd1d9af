WITH parts(part, daypart) AS (VALUES (0, 'night'), (1, 'morning'), (2, 'noon'), (3, 'evening'))
SELECT daypart, count(*) FILTER (breach = 'low') AS low_count, count(*) FILTER (breach = 'high') AS high_count,
    count(breach) AS breaches, (rank() OVER (ORDER BY count(breach) DESC))::INT AS daypart_rank
FROM parts LEFT JOIN $alarms ON part = hour(event_time) // 6
GROUP BY daypart
