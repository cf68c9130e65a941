WITH split AS MATERIALIZED (
    SELECT doc_id, source,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM placed QUALIFY place >= 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(generate_series(place - 4, place)) AS place FROM repeated) GROUP BY 1
), measured AS (
    SELECT doc_id, source, n_symbols, len(words) AS n_words, len(lines) AS n_lines,
        coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id)
), tested AS MATERIALIZED (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repetitive', NULL),
        if(4 * n_symbols > n_words, 'symbols', NULL),
        if(2 * n_dup_lines > n_lines, 'duplicate_lines', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 30 * n_words, 'word_length', NULL)
    ) AS failed_rules
    FROM measured
), rates AS (
    SELECT source, count(*) AS n, avg((failed_rules <> '')::INT) AS rate
    FROM tested WHERE source IS NOT NULL GROUP BY 1
), moments AS (
    SELECT *, avg(rate) OVER () AS mean, var_pop(rate) OVER () AS spread, avg(1 / n) OVER () AS noise
    FROM rates
), hosts AS (
    SELECT source, spread - noise * mean * (1 - mean) AS excess,
        CASE WHEN excess <= 0 OR noise = 1 THEN 1000
            ELSE least(greatest(mean * (1 - mean) * (1 - noise) / excess - 1, 5), 1000)
        END AS strength,
        (n * rate + strength * mean) / (n + strength) AS host_failure_rate,
        rate > 0.5 AND host_failure_rate > 0.5 AS rejected
    FROM moments
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    failed_rules = '' AND rejected IS NOT TRUE AS kept,
    host_failure_rate, rejected IS TRUE AS host_rejected, failed_rules
FROM tested LEFT JOIN hosts USING (source)
