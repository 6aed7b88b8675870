"""The keyword index: how often each term occurs in each chunk, and what each term weighs.

Each task sorts the postings of its own chunks by term. Building the index therefore shuffles only the vocabulary, no
common word crowds one file, and a scan can skip all pages that hold none of the terms it looks for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattlake.functions.text import digest, tokens
from wattlake.sources.scratch import materialize

# The empty term is never a token. It has a posting for every chunk, and its counts are those of the whole corpus.
CORPUS_TERM = ""


@dataclass(frozen=True)
class KeywordIndex:
    """The result of ``invert`` for a set of chunks, and that of ``weigh_terms``."""

    inverted: DataFrame
    weights: DataFrame

    @classmethod
    def of(cls, chunks: DataFrame) -> KeywordIndex:
        """An index of chunks for use within this application, without saving it."""
        inverted = materialize(build_inverted_index(chunks)).frame
        return cls(inverted, compute_idf(count_terms(inverted)))

    @property
    def chunks(self) -> DataFrame:
        """Every ``chunk_id``, with its ``chunk_length`` and the digest ``content`` of its text."""
        return self.inverted.filter(F.col("term") == CORPUS_TERM).select(
            "chunk_id", "chunk_length", "content"
        )

    @property
    def terms(self) -> DataFrame:
        """Each ``term`` with its ``df`` and ``idf``, beside ``n_chunks`` and ``avg_length`` of the corpus."""
        return self.weights.filter(F.col("term") != CORPUS_TERM).drop("tokens")

    @property
    def postings(self) -> DataFrame:
        """One row for each chunk and distinct ``term``, with its count ``tf`` and the ``chunk_length``."""
        return self.inverted.filter(F.col("term") != CORPUS_TERM).select(
            "chunk_id", "term", "tf", "chunk_length"
        )


def with_postings(chunks: DataFrame) -> DataFrame:
    """Each ``chunk_id`` with its number of tokens as ``chunk_length``, its distinct ``terms`` and their counts ``tfs``.

    The counts are the lengths of the runs in its sorted tokens. The digest ``content`` lets searches recognise
    copies of a chunk without reading any text.
    """
    ordered, ends = F.col("_ordered"), F.col("_ends")
    run_ends = F.transform(
        ordered,
        lambda token, at: F.when(token == F.get(ordered, at + 1), -1).otherwise(at),
    )
    return (
        chunks.withColumn("_ordered", F.sort_array(tokens(F.col("chunk_text"))))
        .withColumn("_ends", F.array_remove(run_ends, -1))
        .select(
            "chunk_id",
            digest(F.col("chunk_text")).alias("content"),
            F.size(ordered).cast("long").alias("chunk_length"),
            F.transform(ends, lambda end: F.get(ordered, end)).alias("terms"),
            F.transform(
                ends, lambda end, run: end - F.coalesce(F.get(ends, run - 1), F.lit(-1))
            ).alias("tfs"),
        )
    )


def build_inverted_index(chunks: DataFrame) -> DataFrame:
    """The postings of chunks in the order in which they are stored. Only those of ``CORPUS_TERM`` have a ``content``."""
    terms = F.posexplode_outer(F.array_append("terms", CORPUS_TERM)).alias(
        "place", "term"
    )
    placed = with_postings(chunks).select(
        "chunk_id", "chunk_length", "content", "tfs", terms
    )
    content = F.when(F.col("term") == CORPUS_TERM, F.col("content")).alias("content")
    postings = placed.select(
        "term",
        "chunk_id",
        F.get("tfs", "place").cast("long").alias("tf"),
        "chunk_length",
        content,
    )
    return postings.sortWithinPartitions("term")


def count_terms(inverted: DataFrame) -> DataFrame:
    """In how many chunks each ``term`` occurs, as ``df``. The row of ``CORPUS_TERM`` also counts all ``tokens``."""
    lengths = F.when(F.col("term") == CORPUS_TERM, F.col("chunk_length")).otherwise(0)
    return inverted.groupBy("term").agg(
        F.count("*").alias("df"), F.sum(lengths).alias("tokens")
    )


def update_term_counts(
    counts: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """``count_terms`` after some postings were added and others removed, without reading those that stayed."""
    taken_back = count_terms(removed).select("term", -F.col("df"), -F.col("tokens"))
    changes = (
        counts.select("term", "df", "tokens")
        .union(count_terms(added))
        .union(taken_back)
    )
    return (
        changes.groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("tokens").alias("tokens"))
        .filter("df > 0")
    )


def compute_idf(counts: DataFrame, floor_share: float = 0.25) -> DataFrame:
    """Add each term's BM25 weight ``idf`` to ``count_terms``, and the number and mean length of all chunks.

    A term in over half of the chunks would weigh less than nothing, and gets ``floor_share`` of the mean weight.
    """
    df, corpus = F.col("df"), Observation()
    counted = materialize(
        counts.observe(
            corpus, F.max(df).alias("chunks"), F.max("tokens").alias("tokens")
        )
    ).frame
    n_chunks = corpus.get["chunks"] or 0
    n_tokens = corpus.get["tokens"] or 0

    weight = F.log(n_chunks - df + 0.5) - F.log(df + 0.5)
    floor = (
        floor_share
        * counted.filter(F.col("term") != CORPUS_TERM).agg(F.avg(weight)).scalar()
    )
    return counted.withColumns(
        {
            "idf": F.when(weight >= 0, weight).otherwise(floor),
            "n_chunks": F.lit(n_chunks).cast("long"),
            "avg_length": F.lit(n_tokens / max(n_chunks, 1)),
        }
    )
