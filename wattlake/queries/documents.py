"""Queries for document chunking, indexing, search and question answering with citations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.models.pretrained import resolve_encoder
from wattlake.operators import bm25, chunking
from wattlake.operators.frames import union_all
from wattlake.operators.postings import KeywordIndex
from wattlake.plans.answering import answer_from_documents
from wattlake.plans.indexing import DocumentIndex
from wattlake.plans.lake import Lake
from wattlake.queries.lakehouse import DEFAULT_CUTOFF
from wattlake.sources.datasets import read_dataset
from wattlake.sources.scratch import new_scratch_path


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "guide_docs", spread=True)


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each page into overlapping chunks at natural text boundaries."""
    return chunking.cut_documents(
        _read_documents(spark, data_dir).select("doc_id", "body")
    )


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page and chunk counts for each document."""
    return chunking.compute_corpus_stats(_read_documents(spark, data_dir))


def index_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write chunks, embeddings and a keyword index for all documents, and return the vector store contents."""
    index = DocumentIndex(spark, new_scratch_path(spark, "index"))
    index.build(_read_documents(spark, data_dir))
    return index.read().chunks.select(
        *chunking.CHUNK_KEY, "file_path", "chunk_text", "embedding"
    )


def embed_with_model(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Embed each chunk and non-null question with the given model, then save and return the embeddings.

    The ``kind`` column distinguishes chunks from questions.
    """
    chunks = chunk_documents(spark, data_dir).withColumnRenamed("chunk_text", "text")
    questions = read_dataset(spark, data_dir, "user_questions").select(
        "query_id", F.col("question").alias("text")
    )
    texts_by_kind = {"chunk": chunks, "question": questions.dropna()}
    texts = union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in texts_by_kind.items()
    )
    vector_table = Lake.in_scratch(spark).table("vectors")
    vector_table.overwrite(
        texts.withColumn("embedding", resolve_encoder(spark, model)(F.col("text")))
    )
    return vector_table.read()


def refresh_document_index(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Index document versions loaded before the cutoff, refresh with the rest, and summarize changes per path."""
    documents = _read_documents(spark, data_dir)
    index = DocumentIndex(spark, new_scratch_path(spark, "index"))
    index.refresh(documents.filter(F.col("loaded_at") < cutoff))
    before = index.read()
    index.refresh(documents.filter(F.col("loaded_at") >= cutoff))
    after = index.read()
    return chunking.summarize_version_changes(
        before.editions, before.chunks, after.editions, after.chunks
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five documents per question by BM25 score, each with its best-matching chunk."""
    keyword_index = KeywordIndex.of(
        chunking.with_chunk_ids(chunk_documents(spark, data_dir))
    )
    hits = bm25.search_documents(
        keyword_index, read_dataset(spark, data_dir, "user_questions")
    )
    return hits.select("query_id", "hit_rank", "chunk_id.*", "score")


def answer_questions_job(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Answer each question from the raw documents and return one row per cited chunk."""
    lake = Lake.in_scratch(spark)
    questions = read_dataset(spark, data_dir, "user_questions")
    answer_from_documents(
        _read_documents(spark, data_dir), questions, lake, top_n=top_n
    )
    citations = (
        lake.rankings.read()
        .filter(F.col("new_rank") <= top_n)
        .join(lake.answers.read(), "query_id")
    )
    return citations.select(
        "query_id",
        F.col("new_rank").alias("source_no"),
        "chunk_id.*",
        "chunk_text",
        "answer",
    )
