-- Each row of `texts` with its text read as every type; null where it is not a good value.
SELECT *,
    CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN TRY_CAST(text AS BIGINT) END AS as_bigint,
    TRY_CAST(as_bigint AS INTEGER) AS as_int,
    CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity')
         THEN TRY_CAST(text AS DOUBLE) END AS as_double,
    CASE lower(text) WHEN 'true' THEN true WHEN 'false' THEN false END AS as_flag,
    CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d ') THEN
        TRY_CAST(text[:19] AS TIMESTAMP) - to_minutes(CASE
            WHEN text[21:] IN ('UTC', 'GMT') THEN 0
            WHEN text[21:] = 'CET' THEN 60
            WHEN text[21:] = 'EET' THEN 120
            WHEN regexp_full_match(text[21:], 'GMT[+-]([01]\d|2[0-3]):[0-5]\d')
                THEN TRY_CAST(text[24] || '1' AS INT) * (60 * TRY_CAST(text[25:26] AS INT) + TRY_CAST(text[28:] AS INT))
        END) END AS as_time
FROM texts
