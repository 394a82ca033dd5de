"""DuckDB reference SQL used to verify the results of selected corpus queries in tests."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NON_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

DEDUPLICATED_LINES_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS key
    FROM numbered
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place)
                       FILTER (doc_id = coalesce(keeper, doc_id)), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
           least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item, size,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

BASE_QUALITY_SIGNALS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_NON_WHITESPACE_WORD_PATTERN}) AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, {_NON_WHITESPACE_WORD_PATTERN})] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS phrase FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(phrase) = 5
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY source, target, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS source FROM docs
    UNION SELECT doc_id, target FROM reachable JOIN links USING (source)
)
SELECT doc_id, n_shingles, min(source) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

HARD_NEGATIVES_SQL = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS alike,
           list_dot_product(a.vector, r.vector)::BIGINT AS score
    FROM usable a JOIN usable r ON len(a.vector) = len(r.vector) AND a.vec_id <> r.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id, (row_number() OVER hardest)::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
WINDOW hardest AS (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
QUALIFY rank <= 5
"""
