"""Predefined queries that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import chat_template, corpus
from wattlake.llm.chat_layouts import normalize_turns
from wattlake.llm.columns import make_struct
from wattlake.llm.corpus import read_documents, read_table
from wattlake.llm.exact_dedup import find_exact_duplicates
from wattlake.llm.licence_templates import BASE_PHRASES
from wattlake.llm.licences import scan_licences
from wattlake.llm.line_dedup import dedup_lines
from wattlake.llm.near_dedup import find_near_duplicates
from wattlake.llm.pii import pseudonymise
from wattlake.llm.url_filter import filter_urls, build_keyword_blocklist

SECRET_SETTING = "spark.wattlake.pseudonymSecret"
# This secret is public, so anyone can reverse its pseudonyms. It exists only so the query can run on sample data.
_SAMPLE_DATA_SECRET = "sample data only"

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return each document's text and removed line count."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase count and positions, licence labels and highest notice score."""

    def join_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices.label)), ",")

    base_notices = F.filter(
        "notices",
        lambda notice: notice.label.isin([phrase.label for phrase in BASE_PHRASES]),
    )
    return scan_licences(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices.start).alias("first_word"),
        F.array_max(base_notices.start).alias("last_word"),
        join_labels(base_notices).alias("base_labels"),
        join_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return corpus.tokenize_with_digests(read_documents(spark, data_dir)).drop(
        "token_ids"
    )


def conversation_records(conversations: DataFrame) -> DataFrame:
    """Convert a table of conversation turns into input records for ``normalize_turns``."""
    return conversations.select(
        "conv_id",
        F.col("turn").alias("position"),
        F.struct("role", "text").alias("record"),
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse them back, and hash each conversation's turns and the text selected by its loss mask.

    SHA-256 cannot be combined from partial results, so unlike the formatting step, this report collects each
    conversation into a single row.
    """
    text = F.col("text")
    serialized_turns = F.transform(
        chat_template.parse_turns(text),
        lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text),
    )
    parsed_part = make_struct(
        part=F.col("part"),
        turns=serialized_turns,
        trained=chat_template.extract_loss_text(text, F.col("loss_spans")),
    )
    conversations = (
        chat_template.format_chats(normalize_turns(records))
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(parsed_part)).alias("parts"),
            F.sum(F.length(text)).alias("formatted_chars"),
        )
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.trained", "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict from ``URL_RULES``, falling back to a hostname keyword blocklist."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return filter_urls(pages, rules, build_keyword_blocklist(pages)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document, with its source's size and target."""
    return corpus.plan_standard_mix(read_documents(spark, data_dir)).usage()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled as good as the trusted text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return (
        corpus.build_quality_rules(docs, read_table(spark, data_dir, "labels"))
        .judge(docs)
        .drop("text")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymised, using the secret configured in ``SECRET_SETTING``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymised = pseudonymise(
        docs, spark.conf.get(SECRET_SETTING, _SAMPLE_DATA_SECRET)
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("findings").cast("long").alias("n_replaced"),
        "findings",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), ignore_case=True, keep_largest=True
    )
