"""Reference DuckDB queries for some of the reports. They define the tests' expected results and are not built to scale."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start:start + 4], ' ') FOR start IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.size >= 85 * (a.size + b.size - common.size)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, ' ' || array_to_string(regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+'), ' ') || ' ' AS spaced
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words FROM benchmark
), shingles AS (
    SELECT DISTINCT item_id, words, unnest(
        [array_to_string(words[start:start + 4], ' ') FOR start IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM items WHERE len(words) > 0
), matches AS (
    SELECT doc_id, item_id, avg(contains(spaced, ' ' || shingle || ' ')::INT) AS containment
    FROM texts, shingles
    GROUP BY doc_id, item_id, words
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id, max(containment) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

RULE_VERDICTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        count(DISTINCT [text]) OVER (PARTITION BY source) AS on_host,
        count(*) OVER (PARTITION BY source, text) AS copies, min(doc_id) OVER (PARTITION BY source, text) AS text_id
    FROM documents
), runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 7)) AS start,
        unnest([words[first_word:first_word + 7] FOR first_word IN generate_series(1, len(words) - 7)]) AS run
    FROM worded
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, length(line) AS chars, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        lower(regexp_replace(line, '\PL', '', 'g')) AS plain
    FROM (SELECT doc_id, source, on_host, copies, text_id, unnest(string_split(body, chr(10))) AS line FROM worded)
), marked AS (
    SELECT *,
        plain != '' AND count(DISTINCT text_id) OVER same_line > least(10, greatest(3, 0.005 * on_host)) AS is_over
    FROM lines WINDOW same_line AS (PARTITION BY source, plain)
), weighed AS (
    SELECT *, 2 * sum(chars * is_over::INT) OVER same_text > sum(chars) OVER same_text AS is_copy
    FROM marked WINDOW same_text AS (PARTITION BY doc_id)
), owners AS (
    SELECT source, plain, first(text_id ORDER BY copies DESC, text_id) FILTER (is_copy) AS text_id, true AS is_own
    FROM weighed WHERE is_over GROUP BY source, plain
    HAVING 2 * count(DISTINCT doc_id) FILTER (is_copy) > count(DISTINCT doc_id)
), judged AS (
    SELECT *, is_over AND NOT (spares_own AND is_own IS NOT NULL) AS is_removed
    FROM weighed LEFT JOIN owners USING (source, plain, text_id), (VALUES (true), (false)) AS ways(spares_own)
), both_ways AS (
    SELECT doc_id, spares_own,
        count(line) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(*) FILTER (is_removed) AS n_removed_lines,
        coalesce(sum(chars) FILTER (NOT is_removed), 0)::BIGINT AS n_chars_left,
        coalesce(sum(line_words) FILTER (NOT is_removed), 0) AS n_words_left,
        n_words_left >= 20 AND n_chars_left >= 50 AND 2 * n_chars_left >= sum(chars) AS has_enough_left
    FROM judged GROUP BY doc_id, spares_own
), by_document AS (
    FROM both_ways QUALIFY spares_own = bool_or(spares_own AND has_enough_left) OVER (PARTITION BY doc_id)
), counts AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, n_removed_lines, n_chars_left, has_enough_left
    FROM worded JOIN by_document USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, NOT base_failed AND has_enough_left AS kept,
    n_removed_lines, n_chars_left
FROM counts
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes FROM pages
), marked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS kept
    FROM payloads
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN kept IS NULL THEN 'response' ELSE 'revisit' END AS record_type, kept AS refers_to
FROM marked
"""

TRAINING_TRIPLETS_SQL = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS is_alike,
        list_inner_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""
