WITH checked AS (
    SELECT *, min(seq) FILTER (status <> 'ok') OVER (PARTITION BY channel) AS first_bad_seq FROM $decoded_messages)
SELECT channel, count(*) AS messages, count(*) FILTER (status <> 'ok') AS bad_messages, first_bad_seq,
    any_value(status) FILTER (seq = first_bad_seq) AS reason,
    count(*) FILTER (first_bad_seq IS NULL OR seq < first_bad_seq) AS passed
FROM checked
GROUP BY channel, first_bad_seq
