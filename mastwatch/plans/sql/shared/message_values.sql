-- Every field of every strict JSON object among the rows of `bodies`, as text. Of repeated fields the last counts.
WITH objects AS (
    SELECT seq, body
    FROM bodies
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
      -- DuckDB also accepts trailing commas and bare NaN or Infinity.
      AND NOT regexp_matches(regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|(?i)nan|inf'))
SELECT seq, field.key AS name, arg_max_null(field.value ->> '$', field.id) AS text
FROM objects LEFT JOIN json_each(CASE WHEN json_valid(body) THEN body END) AS field ON true
GROUP BY ALL
