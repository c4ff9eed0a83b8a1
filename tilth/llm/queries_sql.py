"""DuckDB reference SQL for the corpus queries."""

DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS content
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(3) r(step)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, copy, line,
        lower(regexp_replace(line, '[^\p{L}\p{M}]+', '', 'g')) AS letters,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words
    FROM (SELECT doc_id, source, md5(text) AS copy, unnest(split(text, chr(10))) AS line FROM texts)
), judged AS (
    SELECT doc_id, line, line_words,
        letters != '' AND count(DISTINCT copy) OVER (PARTITION BY source, letters) > 5 boilerplate
    FROM lines
), line_counts AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) n_dup_lines,
        count(*) FILTER (boilerplate) AS n_removed_lines,
        sum(if(boilerplate, line_words, 0))::BIGINT AS n_removed_words
    FROM judged GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed,
        n_words - n_removed_words < 0.4 * n_words AS depleted, n_removed_lines, n_removed_words
    FROM texts JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT (base_failed OR depleted) AS kept, depleted, n_removed_lines, n_removed_words
FROM signals
"""
