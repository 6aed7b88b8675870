"""DuckDB reference SQL for the search queries. These use cross joins and are only suitable for small stores."""

_TOKEN_PATTERN = r"[^\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_FINAL_SIGMA_PATTERN = r"(\pL)Σ(\PL|$)"
_IS_VALID_EMBEDDING = (
    "len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384"
)


def _tokenize_sql(text_expr: str) -> str:
    # DuckDB lowercases one character at a time; dotted capital I and final sigma need full Unicode case mapping.
    case_mapped = rf"regexp_replace(replace(coalesce({text_expr}, ''), 'İ', 'i' || chr(775)), '{_FINAL_SIGMA_PATTERN}', '\1ς\2', 'g')"
    return f"regexp_extract_all(lower({case_mapped}), '{_TOKEN_PATTERN}')"


_INDEX_CTES = f"""
chunk_tokens AS (SELECT chunk_id, {_tokenize_sql("chunk_text")} AS tokens FROM stored_chunks),
corpus AS (SELECT count(*) AS n_chunks, avg(len(tokens)) AS avg_length FROM chunk_tokens),
postings AS (
  SELECT chunk_id, term, count(*) AS tf, chunk_length
  FROM (SELECT chunk_id, unnest(tokens) AS term, len(tokens) AS chunk_length FROM chunk_tokens) GROUP BY ALL
),
raw_weights AS (
  SELECT *, ln(n_chunks - df + 0.5::DOUBLE) - ln(df + 0.5::DOUBLE) AS weight
  FROM (SELECT term, count(*) AS df FROM postings GROUP BY term), corpus
),
terms AS (
  SELECT term, df, if(weight >= 0, weight, 0.25 * avg(weight) OVER ()) AS idf, n_chunks, avg_length FROM raw_weights
)"""


def _keyword_hits_ctes(
    k1_values: str = "1.5", b_values: str = "0.75", k: int = 5
) -> str:
    return f"""{_INDEX_CTES},
asked AS (SELECT * FROM user_questions WHERE question IS NOT NULL),
settings AS (SELECT * FROM (SELECT unnest([{k1_values}])::DOUBLE AS k1), (SELECT unnest([{b_values}])::DOUBLE AS b)),
matched AS (
  SELECT k1, b, query_id, chunk_id,
    sum(idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * chunk_length / avg_length))) AS earned
  FROM (SELECT query_id, unnest({_tokenize_sql("question")}) AS term FROM asked)
    JOIN terms USING (term) JOIN postings USING (term), settings
  GROUP BY ALL
),
keyword_hits AS (
  SELECT k1, b, query_id, chunk_id, coalesce(earned, 0) AS score,
    CAST(row_number() OVER (PARTITION BY k1, b, query_id ORDER BY round(score, 6) DESC, chunk_id) AS INTEGER)
      AS hit_rank
  FROM (SELECT k1, b, query_id, chunk_id FROM settings, asked, stored_chunks)
    LEFT JOIN matched USING (k1, b, query_id, chunk_id)
  QUALIFY hit_rank <= {k}
)"""


def _vector_hits_cte(k: int = 5) -> str:
    return f"""
vector_hits AS (
  SELECT query_id, chunk_id, list_distance(asking, stored) ** 2 AS distance,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(round(distance, 12), 6), chunk_id) AS INTEGER)
      AS hit_rank
  FROM (SELECT query_id, embedding::DOUBLE[] AS asking FROM user_questions WHERE {_IS_VALID_EMBEDDING}),
    (SELECT chunk_id, embedding::DOUBLE[] AS stored FROM stored_chunks WHERE {_IS_VALID_EMBEDDING})
  QUALIFY hit_rank <= {k}
)"""


_RESOLVED_CHUNKS_CTE = """
last_copies AS (
  SELECT chunk_id, max(chunk_id) OVER (PARTITION BY chunk_text) AS resolved_chunk_id
  FROM stored_chunks WHERE chunk_text IS NOT NULL
)"""


def _rank_fusion_cte(search_key: str, hits_table: str) -> str:
    return f"""
fused AS (
  SELECT {search_key}, chunk_id, sum(1 / (60 + hit_rank)) AS score,
    CAST(row_number() OVER (PARTITION BY {search_key} ORDER BY round(score, 9) DESC, min([retriever_no, hit_rank]))
      AS INTEGER) AS fused_rank
  FROM (SELECT DISTINCT * FROM {hits_table} WHERE chunk_id IS NOT NULL) GROUP BY {search_key}, chunk_id
)"""


_HYBRID_CTES = f"""{_keyword_hits_ctes()}, {_vector_hits_cte()}, {_RESOLVED_CHUNKS_CTE},
both_lists AS (
  SELECT query_id, 0 AS retriever_no, row_number() OVER (PARTITION BY query_id ORDER BY hit_rank) AS hit_rank,
    resolved_chunk_id AS chunk_id
  FROM vector_hits JOIN asked USING (query_id) JOIN last_copies USING (chunk_id)
  UNION ALL
  SELECT query_id, 1, hit_rank, chunk_id FROM keyword_hits
),
{_rank_fusion_cte("query_id", "both_lists")},
hybrid AS (
  SELECT query_id, fused_rank, chunk_id, score, page, chunk_text
  FROM fused JOIN stored_chunks USING (chunk_id) WHERE fused_rank <= 5
)"""

_TOKEN_OVERLAP_EXPR = f"""coalesce(len(list_intersect({_tokenize_sql("question")}, {_tokenize_sql("chunk_text")}))
  / nullif(len(list_distinct({_tokenize_sql("question")} || {_tokenize_sql("chunk_text")})), 0), 0)"""

_CONTEXT_EXPR = r"""coalesce(string_agg(
  '[Source ' || source_no || ' | page ' || coalesce(page::VARCHAR, 'unknown') || e']\n' || coalesce(chunk_text, ''),
  e'\n\n' ORDER BY source_no), '')"""

_ANSWER_EXPR = rf"""e'\nBased on the retrieved documents:\n\nQuestion:\n' || question || e'\n\nRelevant information:\n'
  || {_CONTEXT_EXPR} || e'\n\nAnswer:\nThe answer is generated from the retrieved energy management documents.\n'"""

_GRADES_CTES = """
grades AS (
  SELECT query_id, chunk_id, max(grade) AS grade
  FROM relevance_labels SEMI JOIN stored_chunks USING (chunk_id) WHERE grade > 0 GROUP BY ALL
),
ideal AS (
  SELECT query_id, sum(grade / log2(place + 1)) AS best_gain
  FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS place FROM grades)
  WHERE place <= 5 GROUP BY query_id
)"""

_NDCG_EXPR = "coalesce(sum(grade / log2(hit_rank + 1)) / max(best_gain), 0)"

BM25_POSTINGS_SQL = f"WITH {_INDEX_CTES} SELECT * FROM postings"

BM25_TERMS_SQL = f"WITH {_INDEX_CTES} SELECT * FROM terms"

BM25_TOP_K_SQL = f"WITH {_keyword_hits_ctes()} SELECT query_id, hit_rank, chunk_id, score FROM keyword_hits"

DENSE_TOP_K_SQL = f"WITH {_vector_hits_cte()} SELECT query_id, hit_rank, chunk_id, distance FROM vector_hits"

VECTOR_STORE_AUDIT_SQL = f"""
SELECT source_path, count(*) AS chunks, count(*) - count(DISTINCT (page, chunk_text)) AS repeated_chunks,
  count(*) FILTER (coalesce(chunk_text, '') = '') AS no_text, count(*) - count(*) FILTER ({_IS_VALID_EMBEDDING}) AS bad_vectors,
  count(*) FILTER ({_IS_VALID_EMBEDDING} AND list_min(embedding) = 0 AND list_max(embedding) = 0) AS zero_vectors
FROM stored_chunks GROUP BY source_path
"""

RESOLVE_HITS_BY_CONTENT_SQL = f"""
WITH {_RESOLVED_CHUNKS_CTE}
SELECT search_id, retriever_no, hit_rank, chunk_id, resolved_chunk_id,
  CAST(row_number() OVER (PARTITION BY search_id, retriever_no ORDER BY hit_rank) AS INTEGER) AS resolved_rank
FROM (SELECT DISTINCT * FROM retriever_hits) JOIN last_copies USING (chunk_id)
"""

FUSE_RANKINGS_SQL = (
    f"WITH {_rank_fusion_cte('search_id', 'retriever_hits')} SELECT * FROM fused"
)

HYBRID_SEARCH_SQL = f"WITH {_HYBRID_CTES} SELECT * FROM hybrid"

RERANK_CANDIDATES_SQL = f"""
WITH candidates AS (
  SELECT search_id, query_id, chunk_id, min([retriever_no, hit_rank]) AS appearance FROM retriever_hits GROUP BY ALL
),
scored AS (
  SELECT candidates.*, {_TOKEN_OVERLAP_EXPR} AS score
  FROM candidates JOIN user_questions USING (query_id) JOIN stored_chunks USING (chunk_id)
)
SELECT search_id, query_id, chunk_id, score,
  CAST(row_number() OVER (PARTITION BY search_id, query_id ORDER BY score DESC, appearance) AS INTEGER) AS new_rank
FROM scored
"""

CITED_ANSWERS_SQL = f"""
WITH {_rank_fusion_cte("search_id", "retriever_hits")},
sources AS (
  SELECT search_id, page, chunk_text, row_number() OVER (PARTITION BY search_id ORDER BY fused_rank) AS source_no
  FROM fused JOIN stored_chunks USING (chunk_id) QUALIFY source_no <= 3
)
SELECT search_id, query_id, CAST(count(source_no) AS INTEGER) AS source_count, {_CONTEXT_EXPR} AS context,
  {_ANSWER_EXPR} AS answer
FROM (SELECT DISTINCT search_id, query_id FROM retriever_hits)
  JOIN user_questions USING (query_id) LEFT JOIN sources USING (search_id)
WHERE question IS NOT NULL GROUP BY search_id, query_id, question
"""

ANSWER_FROM_STORE_SQL = f"""
WITH {_HYBRID_CTES},
sources AS (
  SELECT query_id, chunk_id, page, chunk_text,
    row_number() OVER (PARTITION BY query_id ORDER BY {_TOKEN_OVERLAP_EXPR} DESC, fused_rank) AS source_no
  FROM hybrid JOIN asked USING (query_id) QUALIFY source_no <= 3
)
SELECT query_id, coalesce(list(chunk_id ORDER BY source_no) FILTER (chunk_id IS NOT NULL), []) AS source_chunk_ids,
  {_ANSWER_EXPR} AS answer
FROM asked LEFT JOIN sources USING (query_id) GROUP BY query_id, question
"""

RETRIEVAL_QUALITY_SQL = f"""
WITH {_HYBRID_CTES}, {_GRADES_CTES},
hits AS (
  SELECT 'bm25' AS retriever, query_id, hit_rank, chunk_id FROM keyword_hits
  UNION ALL SELECT 'dense', query_id, hit_rank, chunk_id FROM vector_hits
  UNION ALL SELECT 'hybrid', query_id, fused_rank, chunk_id FROM hybrid
)
SELECT query_id, retriever, count(grade) / 5 AS precision_at_5,
  coalesce(1 / min(hit_rank) FILTER (grade > 0), 0) AS reciprocal_rank, {_NDCG_EXPR} AS ndcg_at_5
FROM (SELECT query_id, unnest(['bm25', 'dense', 'hybrid']) AS retriever FROM asked)
  LEFT JOIN hits USING (query_id, retriever) LEFT JOIN grades USING (query_id, chunk_id)
  LEFT JOIN ideal USING (query_id)
GROUP BY query_id, retriever
"""

COMPARE_SEARCH_SETTINGS_SQL = f"""
WITH {_keyword_hits_ctes(k=20)}, {_vector_hits_cte(k=20)}, {_RESOLVED_CHUNKS_CTE}, {_GRADES_CTES},
depths AS (SELECT unnest([5, 10, 20]) AS k),
grid AS (SELECT * FROM depths, (SELECT unnest([1, 60]) AS fusion_constant), (SELECT unnest([3, 5]) AS top_n)),
both_lists AS (
  SELECT k, query_id, 0 AS retriever_no, row_number() OVER (PARTITION BY k, query_id ORDER BY hit_rank) AS place,
    resolved_chunk_id AS chunk_id
  FROM vector_hits JOIN asked USING (query_id) JOIN last_copies USING (chunk_id) JOIN depths ON hit_rank <= k
  UNION ALL
  SELECT k, query_id, 1, hit_rank, chunk_id FROM keyword_hits JOIN depths ON hit_rank <= k
),
fused AS (
  SELECT k, fusion_constant, top_n, query_id, chunk_id, row_number() OVER (
    PARTITION BY k, fusion_constant, top_n, query_id
    ORDER BY round(sum(1 / (fusion_constant + place)), 9) DESC, min([retriever_no, place])) AS hit_rank
  FROM both_lists JOIN grid USING (k) GROUP BY k, fusion_constant, top_n, query_id, chunk_id QUALIFY hit_rank <= k
),
scored AS (
  SELECT query_id, chunk_id, {_TOKEN_OVERLAP_EXPR} AS overlap
  FROM (SELECT DISTINCT query_id, chunk_id FROM fused) JOIN asked USING (query_id) JOIN stored_chunks USING (chunk_id)
),
reranked AS (
  SELECT *, row_number() OVER (PARTITION BY k, fusion_constant, top_n, query_id ORDER BY overlap DESC, hit_rank) AS place
  FROM fused JOIN scored USING (query_id, chunk_id)
),
judged AS (
  SELECT k, fusion_constant, top_n, query_id, count(grade) FILTER (place <= top_n) AS relevant,
    coalesce(sum(grade / log2(hit_rank + 1)) FILTER (hit_rank <= 5) / max(best_gain), 0) AS ndcg
  FROM reranked LEFT JOIN grades USING (query_id, chunk_id) LEFT JOIN ideal USING (query_id) GROUP BY ALL
)
SELECT k, fusion_constant, top_n, coalesce(avg(ndcg), 0) AS fused_ndcg,
  coalesce(avg(relevant / top_n), 0) AS cited_precision, coalesce(avg(sign(relevant)), 0) AS answered_share
FROM grid LEFT JOIN judged USING (k, fusion_constant, top_n) GROUP BY ALL
"""

TUNE_BM25_SQL = f"""
WITH {_keyword_hits_ctes("1.0, 1.5, 2.0", "0.5, 0.75, 1.0")}, {_GRADES_CTES},
judged AS (
  SELECT k1, b, query_id, {_NDCG_EXPR} AS ndcg
  FROM keyword_hits LEFT JOIN grades USING (query_id, chunk_id) LEFT JOIN ideal USING (query_id) GROUP BY ALL
)
SELECT k1::DECIMAL(3, 2) AS k1, b::DECIMAL(3, 2) AS b, coalesce(avg(ndcg), 0) AS mean_ndcg,
  row_number() OVER (ORDER BY round(mean_ndcg, 9) DESC, k1, b) = 1 AS is_best
FROM settings LEFT JOIN judged USING (k1, b) GROUP BY settings.k1, settings.b
"""
