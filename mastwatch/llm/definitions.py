"""Independent DuckDB SQL reference implementations of some corpus plans, used by the tests to verify their output."""

QUALITY_REPORT_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8),
repeats AS (
    SELECT doc, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc, run) > 1), range(8) steps(step) GROUP BY doc),
lines AS (
    SELECT doc, line, len(regexp_extract_all(line, '[|•·›→]| > ')) AS separators, CASE
        WHEN separators > 0 AND length(line) < 25 * (separators + 1) OR regexp_full_match(lower(line),
            '\W*(home|menu|search|next|previous|back to top|skip to content|read more|click here|log in|sign in'
            || '|sign up|share|contact us|about us)\W*') THEN 'navigation'
        WHEN length(line) <= 200 AND regexp_matches(lower(line),
            'all rights reserved|privacy policy|cookie policy|uses cookies|use of cookies|terms of use'
            || '|terms of service|enable javascript|subscribe to our newsletter|lorem ipsum') THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?:;…。！？؟।]["'')\]”’»」』\x20\x09-\x0D]*$')
            OR 10 * len(regexp_extract_all(line, '[#*$%&|<>]')) > length(line)
            OR len(regexp_extract_all(line, '[!?]{2,}')) > 2 THEN 'punctuation' END AS broken
    FROM (SELECT doc, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')),
cleaning AS (
    SELECT doc, count(line) AS n_lines, count(line) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (broken = 'navigation') AS n_navigation_lines,
           count(*) FILTER (broken = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (broken = 'punctuation') AS n_punctuation_lines,
           coalesce(sum(length(line)) FILTER (broken IS NOT NULL) / sum(length(line)), 0) AS lost_share
    FROM docs LEFT JOIN lines USING (doc) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.5 AS kept,
       n_lines, n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM docs JOIN cleaning USING (doc) LEFT JOIN repeats USING (doc)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
               [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) END AS shingles,
           coalesce(len(shingles), 0) AS n_shingles
    FROM worded),
held AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
