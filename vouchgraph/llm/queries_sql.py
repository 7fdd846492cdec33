"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT doc_id, word, place,
           whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

QUALITY_MEASURES = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole_text, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
         range(8) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole_text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole_text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""
