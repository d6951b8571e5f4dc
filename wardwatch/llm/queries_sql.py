"""DuckDB SQL reference implementations of the corpus queries.

These use brute-force all-pairs comparisons, so they are only suitable for small tables. Columns that depend on a model
or on templates are omitted.
"""

import string

_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _passages(table: str, word_pattern: str, ngram_size: int) -> str:
    """Build the ``<table>_rows`` and ``<table>_passages`` CTEs.

    The first tokenizes each row into words. The second has an n-gram of up to ``ngram_size`` words per word offset.
    """
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(1, ngram_size)
    )
    return f"""
    {table}_rows AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, regexp_extract_all({_ascii_lower_sql("text")}, '{word_pattern}') AS word_list,
               len(word_list) AS n_words
        FROM {table}),
    {table}_passages AS MATERIALIZED (
        SELECT row_no, place, word, concat_ws(' ', word, {lead_exprs}) || ' ' AS passage,
               least({ngram_size}, n_words - place) AS width, place = 0 OR width = {ngram_size} AS is_window
        FROM (SELECT row_no, n_words, unnest(word_list) AS word, unnest(range(n_words)) AS place FROM {table}_rows)
        WINDOW in_text AS (PARTITION BY row_no ORDER BY place))"""


DOCUMENT_DUPLICATES = f"""
    WITH RECURSIVE {_passages("documents", _WHITESPACE_WORD_PATTERN, 5)},
    shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY row_no) AS n_shingles
        FROM (SELECT DISTINCT row_no, passage FROM documents_passages WHERE is_window)),
    links AS MATERIALIZED (
        SELECT a.row_no AS near, b.row_no AS far
        FROM shingles a JOIN shingles b USING (passage)
        GROUP BY near, far, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))),
    reached AS (
        -- Repeated rows are one document, even without words.
        SELECT a.row_no AS origin, b.row_no FROM documents_rows a
        JOIN documents_rows b ON a.doc_id IS NOT DISTINCT FROM b.doc_id AND a.text IS NOT DISTINCT FROM b.text
        UNION
        SELECT origin, far FROM reached JOIN links ON row_no = near),
    components AS (
        SELECT origin AS row_no, min(doc_id) AS component_id, count(*) AS group_size
        FROM reached JOIN documents_rows USING (row_no) GROUP BY origin)
    SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, group_size
    FROM documents_rows JOIN components USING (row_no)
    LEFT JOIN (SELECT DISTINCT row_no, n_shingles FROM shingles) USING (row_no)"""

DOCUMENT_CONTAMINATION = f"""
    WITH {_passages("documents", _NORMALIZED_WORD_PATTERN, 13)}, {_passages("benchmark", _NORMALIZED_WORD_PATTERN, 13)},
    windows AS (
        SELECT CAST(item_id AS VARCHAR) AS item, word, passage, width
        FROM benchmark_passages JOIN benchmark_rows USING (row_no) WHERE is_window),
    hit_words AS (
        SELECT row_no, item, unnest(range(place, place + w.width)) AS hit
        FROM documents_passages d JOIN windows w ON d.word = w.word AND starts_with(d.passage, w.passage)),
    found AS (
        SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
               sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
        FROM documents_rows LEFT JOIN hit_words USING (row_no) GROUP BY row_no)
    SELECT doc_id, n_words, n_hit, n_items, items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM documents_rows JOIN found USING (row_no)"""

TRAINING_CONVERSATIONS = """
    WITH turns AS (
        SELECT DISTINCT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS message
        FROM conversations WHERE conv_id IS NOT NULL),
    rendered AS (
        SELECT *, concat_ws(':', length(speaker), speaker, message) AS content,
               message || '<|im_end|>' || chr(10) AS said, '<|im_start|>' || speaker || chr(10) || said AS piece
        FROM turns),
    placed AS (
        SELECT *, CAST(sum(length(piece)) OVER in_order AS BIGINT) AS stop
        FROM rendered WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, md5(content))),
    logs AS (
        SELECT conv_id, list(content ORDER BY stop) AS contents, string_agg(piece, '' ORDER BY stop) AS text,
               list({'start': stop - length(said), 'stop': stop} ORDER BY stop) FILTER (speaker = 'assistant') AS spans
        FROM placed GROUP BY conv_id),
    prefixes AS (SELECT contents[:unnest(range(len(contents)))] AS contents FROM logs)
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, len(contents) AS n_turns, text,
           coalesce(spans, []) AS trained_spans
    FROM logs ANTI JOIN prefixes USING (contents) GROUP BY contents, text, spans"""

LICENSE_PHRASES = f"""
    WITH {_passages("documents", _NORMALIZED_WORD_PATTERN, 4)},
    phrases (license, phrase) AS (
        VALUES ('mit', 'under the mit license '), ('apache-2', 'apache license version 2 '), ('cc-by-nc', 'cc by nc ')),
    places AS (SELECT row_no, place, license FROM documents_passages JOIN phrases ON starts_with(passage, phrase))
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
    FROM documents_rows LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words"""

PAGE_RULES = f"""
    WITH rules (rule_host, rule_path) AS (
        VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
    urls AS (
        SELECT row_number() OVER () AS row_no, page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages)
    SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY row_no, page_id, host, path"""
