"""DuckDB SQL fragments used to build the ``_SQL`` reference queries.

Most are common table expressions for use in a ``WITH`` clause. They favor clarity and
correctness over speed, and share no code with the Spark jobs.
"""

from __future__ import annotations


def records(name: str, source: str, json_col: str) -> str:
    """Build a CTE that parses ``json_col`` into status, url, text, text_type and outcome."""

    def last_value(key: str) -> str:
        return f"list_reverse(field_values)[list_position(list_reverse(field_names), '{key}')]"

    # DuckDB also accepts trailing commas, NaN and Infinity, so look for those outside of strings.
    without_strings = rf"""regexp_replace({json_col}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""
    {name} AS (
        SELECT *,
            CASE WHEN NOT coalesce(json_valid({json_col}), false) THEN 'malformed'
                 WHEN regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf') THEN 'malformed'
                 WHEN json_type({json_col}) = 'OBJECT' THEN 'ok' ELSE 'not_object' END AS status,
            CASE WHEN status = 'ok' THEN json_keys({json_col}) END AS field_names,
            CASE WHEN status = 'ok' THEN json_extract({json_col}, '$.*') END AS field_values,
            {last_value("url")} AS url_json,
            {last_value("text")} AS text_json,
            CASE WHEN json_type(url_json) = 'VARCHAR' THEN url_json ->> '$' END AS url,
            CASE WHEN json_type(text_json) = 'VARCHAR' THEN text_json ->> '$' END AS text,
            {json_type("text_json")} AS text_type,
            CASE WHEN status != 'ok' THEN 'rejected'
                 WHEN text_type = 'number' THEN if(text_json::DOUBLE = 0, 'empty', 'article')
                 WHEN text_json::VARCHAR NOT IN ('null', 'false', '""', '[]', '{{}}') THEN 'article'
                 ELSE 'empty' END AS outcome
        FROM {source})"""


def json_type(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE replace(lower(json_type({value})), 'varchar', 'string') END"""


def manifest_cte(entries: str) -> str:
    """Build the ``manifest`` CTE, which maps each directory in ``entries`` to its shard."""
    natural_sort_key = r"""list_transform(regexp_extract_all(entry_name, '\D*\d*'), lambda piece: row(
        regexp_extract(piece, '\D*'),
        regexp_matches(piece, '\d'),
        length(ltrim(regexp_extract(piece, '\d+'), '0')),
        ltrim(regexp_extract(piece, '\d+'), '0')))"""
    return f"""
    manifest AS (
        SELECT subfolder, shard_no, n_entries,
               printf('data-%06d-%06d.tar', shard_no, n_entries) AS shard
        FROM (SELECT entry_name AS subfolder, is_dir, count(*) OVER () AS n_entries,
                     row_number() OVER (ORDER BY {natural_sort_key}, entry_name) AS shard_no
              FROM {entries})
        WHERE is_dir)"""


def terms(text_col: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_col}, '')), '[\p{{L}}\p{{N}}]+')"


def term_counts_cte(
    name: str, source: str, key_col: str, text_col: str = "text"
) -> str:
    """Build a CTE of term frequencies (tf) per ``key_col`` in ``source``."""
    return f"""
    {name} AS (
        SELECT {key_col}, term, count(*) AS tf
        FROM (SELECT {key_col}, unnest({terms(text_col)}) AS term FROM {source}) GROUP BY ALL)"""


def hash_embedding_cte(name: str, source: str, text_col: str = "text") -> str:
    """Build a CTE that adds the hash-64 sums, n_used, quotients and embedding to ``source``."""
    return f"""
    {name} AS (
        SELECT *, list_transform(sums, lambda s: s / n_used) AS quotients,
               list_transform(sums, lambda s: s / n_used)::FLOAT[] AS embedding
        FROM (SELECT *, greatest(len(hashes), 1) AS n_used,
                     list_transform(range(64), lambda c:
                         len(list_filter(hashes, lambda h: h % 128 = c))
                         - len(list_filter(hashes, lambda h: h % 128 = c + 64))) AS sums
              FROM (SELECT *, list_transform({terms(text_col)}[:512],
                                             lambda t: ('0x' || md5(t)[:8])::BIGINT) AS hashes
                    FROM {source})))"""


def half_precision(vector_col: str) -> str:
    """Build an expression that rounds each double in a list to the nearest float16 value."""
    step = "pow(2, greatest(floor(log2(greatest(abs(x), 1e-30))), -14) - 10)"
    clamped = (
        f"list_transform({vector_col}, lambda v: least(greatest(v, -65504), 65504))"
    )
    return f"list_transform({clamped}, lambda x: round_even(x / {step}, 0) * {step})"


def is_valid_vector(vector_col: str = "embedding") -> str:
    n_finite = f"len(list_filter({vector_col}, lambda x: isfinite(x)))"
    return f"coalesce(len({vector_col}) = 64 AND {n_finite} = 64, false)"


def top_k_cte(
    name: str, scores_sql: str, k: int, order: str = "round(score, 6)"
) -> str:
    """Build a CTE of the top ``k`` rows per query from ``scores_sql``, with their hit_rank."""
    return f"""
    {name} AS (
        SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY {order} DESC, doc_id))::INT
                  AS hit_rank
        FROM ({scores_sql}) QUALIFY hit_rank <= {k})"""


def inner_products_query(vectors: str = "vectors", on: str = "true") -> str:
    """Build a SELECT that scores the queries in ``asked`` against ``vectors`` by inner product."""
    return f"""SELECT query_id, doc_id, list_inner_product(asked.v, doc.v) AS score
               FROM asked JOIN {vectors} doc ON {on}"""


PARSED_LINES = records("parsed", "dump_lines", "raw_line")

OUTCOME_COUNTS = """
    count(outcome) AS n_lines,
    count(*) FILTER (outcome = 'rejected') AS n_rejected,
    count(*) FILTER (outcome = 'empty') AS n_empty,
    count(*) FILTER (outcome = 'article') AS n_articles"""

FILE_LINES = r"""
    text_files AS (
        SELECT file_path, try(decode(coalesce(content, ''::BLOB))) AS decoded
        FROM dump_files WHERE NOT is_dir AND len(string_split(file_path, '/')) = 2),
    file_lines AS (
        SELECT file_path, split_part(file_path, '/', 1) AS subfolder,
               split_part(file_path, '/', 2) AS file_name, line_no, raw_line,
               line_no < n_pieces - 1 AS terminated
        FROM (SELECT file_path, len(pieces) AS n_pieces, unnest(pieces) AS raw_line,
                     unnest(range(len(pieces))) AS line_no
              FROM (SELECT *, string_split_regex(decoded, '\r\n|\r|\n') AS pieces FROM text_files))
        WHERE terminated OR raw_line != '')"""

ARTICLES = """
    articles AS (
        SELECT *, subfolder || '_' || article_id || '.txt' AS member_name
        FROM (SELECT *, row_number() OVER (PARTITION BY subfolder ORDER BY file_name, line_no) - 1
                        AS article_id
              FROM parsed WHERE outcome = 'article'))"""

_PAYLOADS = (
    "(SELECT *, try(decode(content)) AS payload FROM shard_members WHERE is_file)"
)

SHARD_DOCUMENTS = f"""{records("payloads", _PAYLOADS, "payload")},
    shard_documents AS (
        SELECT shard, member_pos, member_name, url, text
        FROM payloads WHERE url IS NOT NULL AND text IS NOT NULL)"""

OLD_AND_NEW_PAGES = """
    stored AS (
        SELECT url, arg_max(text, doc_id) AS old_text FROM corpus_docs
        WHERE url IS NOT NULL AND text IS NOT NULL GROUP BY url),
    dumped AS (
        SELECT url, arg_max(text, (subfolder, file_name, line_no)) AS text FROM parsed
        WHERE url IS NOT NULL AND text != '' GROUP BY url)"""

CORPUS_WEIGHTS = f"""{term_counts_cte("counts", "corpus_docs", "doc_id")},
    vocabulary AS (
        SELECT term, count(*) AS df, sum(tf)::BIGINT AS n_occurrences,
               ln(((SELECT count(*) FROM corpus_docs) + 1) / (count(*) + 1)) AS idf,
               row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_id
        FROM counts GROUP BY term),
    weights AS (SELECT *, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term))"""

VECTORS = f"""
    vectors AS (
        SELECT *, embedding::DOUBLE[] AS v FROM doc_vectors WHERE {is_valid_vector()}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY doc_id ORDER BY embedded_at DESC, vector_id DESC))"""

VALID_QUERIES = f"asked AS (SELECT *, embedding::DOUBLE[] AS v FROM search_queries WHERE {is_valid_vector()})"

REPORTS_WITH_RATES = """
    rated AS (
        SELECT *, CASE WHEN batch_idx >= 3 AND seconds > 0 AND isfinite(seconds)
                       THEN batch_size / seconds END AS rate
        FROM (SELECT DISTINCT * FROM batch_timings) JOIN embed_runs USING (run_id))"""
