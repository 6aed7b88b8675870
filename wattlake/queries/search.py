"""Queries that search an existing vector store and process hits logged by external retrievers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.models.kmeans import fit_clusters
from wattlake.models.pretrained import resolve_encoder, resolve_scorer
from wattlake.operators import answers, bm25, dense, evaluation, fusion, rerank
from wattlake.operators.frames import union_all
from wattlake.operators.ordered import with_row_number
from wattlake.operators.postings import KeywordIndex
from wattlake.operators.skew import SkewProfile
from wattlake.plans.answering import QuestionAnswerer, store_answers
from wattlake.plans.indexing import KeywordStore
from wattlake.plans.lake import Lake
from wattlake.plans.tuning import compare_settings
from wattlake.plans.vector_index import VectorIndex
from wattlake.plans.vector_store import VectorStore
from wattlake.sources.datasets import read_dataset
from wattlake.sources.scratch import new_scratch_path


def _read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_chunks")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "user_questions")


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "retriever_hits")


def _read_relevant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_relevant_pairs(
        read_dataset(spark, data_dir, "relevance_labels"), _read_chunks(spark, data_dir)
    )


def _read_chunks_for_tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "stored_chunks", spread=True)


def _build_keyword_index(spark: SparkSession, data_dir: str) -> KeywordIndex:
    return KeywordIndex.of(_read_chunks_for_tokenization(spark, data_dir))


def build_and_save_keyword_index(spark: SparkSession, data_dir: str) -> KeywordIndex:
    """Build and save the keyword index for the stored chunks."""
    return KeywordStore(spark, new_scratch_path(spark, "keywords")).build(
        _read_chunks_for_tokenization(spark, data_dir)
    )


def bm25_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the keyword index, then return its postings (term frequencies per chunk)."""
    return build_and_save_keyword_index(spark, data_dir).postings


def bm25_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the keyword index, then return each term's document frequency and IDF."""
    return build_and_save_keyword_index(spark, data_dir).terms


def bm25_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks for each question by BM25 score."""
    return bm25.search(
        _build_keyword_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def approx_bm25_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five BM25 hits per question, pruning chunks that cannot reach the top five on common terms."""
    return bm25.search_selectively(
        _build_keyword_index(spark, data_dir), _read_questions(spark, data_dir)
    )


def vector_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate chunks and invalid vectors per source."""
    return dense.audit_store(_read_chunks(spark, data_dir))


def reembed_store_job(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Deduplicate and re-embed the store with ``model`` (default: the hashing encoder), then return its chunks."""
    store = VectorStore(
        spark, new_scratch_path(spark, "store"), resolve_encoder(spark, model)
    )
    store.rebuild_from(_read_chunks(spark, data_dir))
    return store.chunks.read()


def dense_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest chunks for each question using exact nearest-neighbour search."""
    return dense.find_nearest_chunks(
        _read_questions(spark, data_dir), _read_chunks(spark, data_dir)
    )


def approx_dense_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each question using a saved vector index."""
    index = VectorIndex(spark, new_scratch_path(spark, "vectors")).build(
        _read_chunks(spark, data_dir)
    )
    return index.search(_read_questions(spark, data_dir))


def approx_related_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each chunk, excluding the chunk itself."""
    return (
        VectorIndex(spark, new_scratch_path(spark, "vectors"))
        .build(_read_chunks(spark, data_dir))
        .related()
    )


def vector_index_cells(
    spark: SparkSession, data_dir: str, cells: int = 16
) -> DataFrame:
    """Cluster the embeddings into cells with k-means, save the centroids and assignments, and return the assignments."""
    vectors = dense.filter_valid_vectors(_read_chunks(spark, data_dir), "chunk_id")
    clusters = fit_clusters(vectors, F.col("embedding"), cells)
    assignments = vectors.withColumn(
        "place", clusters.assign(F.col("embedding"))
    ).select("id", "place.*")
    lake = Lake.in_scratch(spark)
    lake.table("cell_centres").overwrite(
        clusters.centre_table(spark).toDF("cell_no", "centre")
    )
    members_table = lake.table("cell_members")
    members_table.overwrite(assignments.toDF("chunk_id", "cell_no", "distance"))
    return members_table.read()


def resolve_hits_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve logged hits on chunks with identical content to one chunk ID, and drop hits on unknown chunks."""
    hits = (
        _read_hits(spark, data_dir)
        .select("search_id", "retriever_no", "hit_rank", "chunk_id")
        .distinct()
    )
    content_digests = fusion.compute_content_digests(_read_chunks(spark, data_dir))
    return fusion.deduplicate_hits_by_content(
        hits, content_digests, ["search_id", "retriever_no"]
    )


def fuse_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the retrievers' rankings for each logged search using reciprocal rank fusion."""
    return fusion.fuse_rankings(_read_hits(spark, data_dir))


def rerank_candidates(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Rerank each logged search's candidates with ``model`` (default: token overlap with the question)."""
    scorer = resolve_scorer(spark, model)
    return rerank.rerank_hits(
        _read_hits(spark, data_dir),
        _read_questions(spark, data_dir),
        _read_chunks(spark, data_dir),
        scorer,
    )


def cited_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an answer for each logged search, citing its top three chunks."""
    return answers.answer_logged_searches(
        _read_hits(spark, data_dir),
        _read_questions(spark, data_dir),
        _read_chunks(spark, data_dir),
    )


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks for each question using hybrid vector and keyword search."""
    return QuestionAnswerer(_read_chunks(spark, data_dir)).search(
        _read_questions(spark, data_dir)
    )


def answer_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve and rerank chunks for each question, then save and return the cited answers."""
    lake = Lake.in_scratch(spark)
    store_answers(
        QuestionAnswerer(_read_chunks(spark, data_dir)),
        _read_questions(spark, data_dir),
        lake,
    )
    return lake.answers.read()


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate keyword, vector and hybrid search against the relevance labels for each question."""
    questions = _read_questions(spark, data_dir)
    retrieved = QuestionAnswerer(_read_chunks(spark, data_dir)).retrieve(questions)
    hybrid_hits = retrieved.fuse(QuestionAnswerer.k).frame.withColumnRenamed(
        "fused_rank", "hit_rank"
    )
    rankings = {
        "bm25": retrieved.keyword,
        "dense": retrieved.vector,
        "hybrid": hybrid_hits,
    }
    hits = union_all(
        df.select(F.lit(name).alias("retriever"), "query_id", "hit_rank", "chunk_id")
        for name, df in rankings.items()
    )
    metrics = evaluation.compute_ranking_metrics(
        hits,
        questions,
        _read_relevant_pairs(spark, data_dir),
        "retriever",
        list(rankings),
    )
    return metrics.withColumnsRenamed(
        {"precision": "precision_at_5", "ndcg": "ndcg_at_5"}
    )


def compare_search_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each combination of retrieval depth, fusion constant and source count against the relevance labels."""
    answerer = QuestionAnswerer(_read_chunks(spark, data_dir))
    questions = _read_questions(spark, data_dir)
    return compare_settings(
        answerer,
        questions,
        _read_relevant_pairs(spark, data_dir),
        (5, 10, 20),
        (1, 60),
        (3, 5),
    )


def tune_bm25(
    spark: SparkSession,
    data_dir: str,
    k1_values: Sequence[float] = (1.0, 1.5, 2.0),
    b_values: Sequence[float] = (0.5, 0.75, 1.0),
) -> DataFrame:
    """Grid-search the BM25 parameters, returning the mean nDCG of each combination and flagging the best."""
    grid = [bm25.Bm25Params(k1, b) for k1, b in product(k1_values, b_values)]
    questions = _read_questions(spark, data_dir)
    hits = bm25.search_grid(_build_keyword_index(spark, data_dir), questions, grid)
    metrics = evaluation.compute_ranking_metrics(
        hits,
        questions,
        _read_relevant_pairs(spark, data_dir),
        "setting",
        range(len(grid)),
    )

    def get_param_column(name: str):
        return (
            F.lit([getattr(params, name) for params in grid])[F.col("setting")]
            .cast("decimal(3,2)")
            .alias(name)
        )

    mean_ndcg = metrics.groupBy("setting").agg(F.avg("ndcg").alias("mean_ndcg"))
    grid_scores = (
        spark.range(len(grid), numPartitions=1)
        .toDF("setting")
        .join(mean_ndcg, "setting", "left")
        .fillna(0.0)
    )
    results = grid_scores.select(
        get_param_column("k1"), get_param_column("b"), "mean_ndcg"
    )
    ranked = with_row_number(
        results, SkewProfile([]), [-F.round("mean_ndcg", 9), "k1", "b"], "place"
    )
    return ranked.select(*results.columns, (F.col("place") == 1).alias("is_best"))
