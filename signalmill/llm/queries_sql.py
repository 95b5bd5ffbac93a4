"""Brute-force DuckDB reference queries for ``queries``, covering the output columns that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

_NEXT_WORDS = ", ".join(f"lead(word, {offset}) OVER reading" for offset in range(10))
_LOOKAHEAD_CTES = f"""
docs AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
ahead AS (
    SELECT doc_id, place, [{_NEXT_WORDS}] AS ten
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place))"""

VECTOR_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach GROUP BY vec_id"""

BENCHMARK_OVERLAPS = f"""
WITH {_LOOKAHEAD_CTES},
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
starts AS (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items WHERE width > 0),
windows AS (SELECT item_id, width, words[start : start + width - 1] AS run FROM starts),
runs AS (SELECT doc_id, place, ten[1 : width] AS run FROM ahead, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""

BASE_LICENSE_PHRASES = f"""
WITH {_LOOKAHEAD_CTES},
phrases(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
           (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')),
found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM ahead JOIN phrases ON ten[1] = phrase[1] AND ten[1 : len(phrase)] = phrase GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1]::DOUBLE AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER filling - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filling + weight) AS level
    FROM sources WINDOW filling AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""
