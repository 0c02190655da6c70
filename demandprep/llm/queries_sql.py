"""DuckDB reference queries for the corpus jobs expressible in plain SQL. Input tables must have unique ids."""

from string import ascii_lowercase, ascii_uppercase

# SQL has no case folding, so lines that differ only by e.g. "ß" versus "ss" are treated as distinct here.
DOCUMENT_QUALITY = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text, md5(coalesce(text, '')) AS text_key FROM documents
), texts AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, string_split(text, chr(10)) AS parts
    FROM (SELECT DISTINCT text_key, text FROM docs)
), lines AS (
    SELECT text_key, line_no, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           lower(array_to_string(words, ' ')) AS plain,
           len(regexp_extract_all(line, '[A-Za-z]|[^\x00-\x7F]')) AS letters,
           len(regexp_extract_all(line, '[0-9]')) AS digits,
           IF(letters >= 4 * digits, regexp_replace(plain, '[0-9]', '0', 'g'), plain) AS normal
    FROM (SELECT text_key, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line FROM texts)
    WHERE len(words) > 0
), hosts AS (
    SELECT DISTINCT source, text_key FROM docs
), boilerplate AS (
    SELECT DISTINCT text_key, line_no, true AS is_removed
    FROM lines JOIN hosts USING (text_key)
    QUALIFY count(DISTINCT text_key) OVER (PARTITION BY source, normal)
        > CASE WHEN len(words) <= 2 AND strlen(normal) <= 20 THEN 15 ELSE 5 END
), line_counts AS (
    SELECT text_key, count(*) - count(DISTINCT line) AS repeated_lines,
           count(is_removed) AS removed_lines, sum(len(words)) FILTER (is_removed) AS removed_words
    FROM lines LEFT JOIN boilerplate USING (text_key, line_no) GROUP BY text_key
), windows AS (
    SELECT text_key, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_zip(words, words[2:], words[3:], true)) AS triple
    FROM texts
), repeats AS (
    SELECT text_key, count(DISTINCT place) AS repeated_words
    FROM (
        SELECT text_key, unnest([start, start + 1, start + 2]) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY text_key, triple) > 1)
    ) GROUP BY text_key
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(texts.text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(texts.text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(repeated_lines, 0) AS n_dup_lines,
       coalesce(repeated_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(removed_words, 0) <= n_words AS kept,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words,
       coalesce(removed_lines, 0) AS n_removed_lines
FROM docs JOIN texts USING (text_key)
LEFT JOIN line_counts USING (text_key) LEFT JOIN repeats USING (text_key)
"""

# Base32-encode the SHA-1 digest: every five hex digits map to four Base32 characters.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           nullif(min(page_id) OVER (PARTITION BY digest), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::INT >> (15 - n % 4 * 5)) % 32
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([xy[1] * xy[2] FOR xy IN list_zip(asked.vector, other.vector)]), 0) AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""
_NGRAMS_SQL = "unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)])"

_WINDOW_AND_NGRAM_CTES = f"""items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, {_NGRAMS_SQL} AS run
    FROM items WHERE size > 0
), docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, {_NGRAMS_SQL} AS run
    FROM docs, (SELECT DISTINCT size FROM windows)
)"""

BENCHMARK_OVERLAP = f"""
WITH {_WINDOW_AND_NGRAM_CTES}, hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs NATURAL JOIN windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

BENCHMARK_LEAKAGE = f"""
WITH {_WINDOW_AND_NGRAM_CTES}, quotes AS (
    SELECT DISTINCT item_id, run, doc_id FROM windows NATURAL LEFT JOIN runs
), closest AS (
    SELECT item_id, doc_id, count(*) AS shared FROM quotes WHERE doc_id IS NOT NULL GROUP BY item_id, doc_id
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY shared DESC, doc_id) = 1
)
SELECT item_id, count(DISTINCT run) AS n_windows,
       count(DISTINCT run) FILTER (quotes.doc_id IS NOT NULL) AS n_found,
       count(DISTINCT quotes.doc_id) AS n_documents, coalesce(max(shared), 0) AS most_in_one,
       min(closest.doc_id) AS doc_id
FROM items LEFT JOIN quotes USING (item_id) LEFT JOIN closest USING (item_id)
GROUP BY item_id
"""
