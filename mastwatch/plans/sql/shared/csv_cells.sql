-- One row per CSV record and alarm column, with the cell's text and its typed readings.
WITH split AS (
    SELECT file_id, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines FROM alarm_files)),
lines AS (
    SELECT file_id, modified_at, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        regexp_extract_all(line || ',', '[ \t]*("(?:""|[^"]|")*?"|[^,]*?)[ \t]*,', 1).list_transform(
            lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM split
    WHERE regexp_matches(line, '[^ \t]')),
texts AS (
    SELECT record.file_id, record.modified_at, record.line_no, name,
        record.cells[list_position(header.cells, name)] AS text
    FROM lines AS record
    JOIN lines AS header ON header.file_id = record.file_id AND header.is_header AND NOT record.is_header,
    unnest(['station_id', 'datapoint_id', 'alarm_id', 'event_time', 'value', 'valueThreshold', 'isActive'])
        AS names(name))
FROM $typed_texts
