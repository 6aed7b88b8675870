import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at, frame
from wattlake.errors import IndexMismatchError
from wattlake.models.encoders import NamedEncoder
from wattlake.operators.chunking import Chunker
from wattlake.operators.postings import KeywordIndex
from wattlake.plans.answering import QuestionAnswerer
from wattlake.plans.indexing import DocumentIndex
from wattlake.plans.vector_store import VectorStore
from wattlake.schemas import DOCUMENT_SCHEMA, STORED_CHUNK_SCHEMA

FIRST_BATCH = [
    (1, "a", at(1), "pump valve\f\fboiler"),
    (2, "b", at(1), "solar pump"),
    (3, "c", at(5), None),
]
SECOND_BATCH = [
    (4, "a", at(2), "tariff\fpump valve"),
    (5, "c", at(2), "an older edition"),
    (6, "d", at(2), "pump pump"),
]
EXPECTED_CHUNKS = [
    (2, "solar pump"),
    (4, "tariff"),
    (4, "pump valve"),
    (6, "pump pump"),
]


def stamping(marker: float):
    """Return a stub encoder whose constant embedding identifies the run that embedded a text."""
    return NamedEncoder(
        "stamping",
        lambda text: F.when(text.isNotNull(), F.array(F.lit(marker).cast("float"))),
    )


def assert_index_up_to_date(index: DocumentIndex) -> None:
    view = index.read()
    assert_rows_equal(view.chunks.select("doc_id", "chunk_text"), EXPECTED_CHUNKS)
    assert_rows_equal(view.editions.select("doc_id"), [(2,), (3,), (4,), (6,)])
    rebuilt_keywords = KeywordIndex.of(view.chunks.select("chunk_id", "chunk_text"))
    assert_rows_equal(view.keywords.terms, rebuilt_keywords.terms)
    assert_rows_equal(view.keywords.postings, rebuilt_keywords.postings)


def test_rebuild_overwrites_index(spark, lake):
    index = DocumentIndex(spark, lake.path("index"))
    index.build(frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH + SECOND_BATCH))
    assert index.build(frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH)) == (4, 3)
    assert (
        index.read().chunks.count() == index.read().keywords.terms.first().n_chunks == 3
    )


@pytest.mark.parametrize("purge_share, purges", [(0.1, True), (0.9, False)])
def test_refresh_embeds_only_new_text_and_is_idempotent(
    spark, lake, purge_share, purges
):
    DocumentIndex(spark, lake.path("index"), stamping(1)).refresh(
        frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH)
    )
    index = DocumentIndex(
        spark, lake.path("index"), stamping(2), purge_share=purge_share
    )
    (first_folder,) = index.entries.folders()
    index.refresh(frame(spark, DOCUMENT_SCHEMA, SECOND_BATCH))
    assert_index_up_to_date(index)
    assert_rows_equal(
        index.read().chunks.filter("embedding[0] = 2").select("chunk_text"),
        [("tariff",), ("pump pump",)],
    )
    assert (first_folder not in index.entries.folders()) == purges
    assert index.entries.read().filter("doc_id = 1").isEmpty() == purges

    version = index.entries.version
    index.refresh(frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH + SECOND_BATCH))
    assert index.entries.version == version


def test_accumulated_stale_rows_trigger_purge(spark, lake):
    index = DocumentIndex(spark, lake.path("index"), stamping(1), purge_share=0.25)
    index.refresh(frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH))
    row_counts = []
    for doc_id in (7, 8):
        index.refresh(
            frame(spark, DOCUMENT_SCHEMA, [(doc_id, "b", at(doc_id), "solar")])
        )
        row_counts.append(index.entries.read().count())
    assert row_counts == [7, 5]


def test_new_document_version_can_reuse_doc_id(spark, lake):
    index = DocumentIndex(spark, lake.path("index"), stamping(1), purge_share=1)
    for hour, body in enumerate(["old", "new"]):
        index.refresh(frame(spark, DOCUMENT_SCHEMA, [(7, "7.txt", at(hour), body)]))
    assert_rows_equal(index.read().chunks.select("chunk_text"), [("new",)])
    assert_rows_equal(index.read().keywords.terms.select("term", "df"), [("new", 1)])


def test_refresh_recovers_from_partial_failure(spark, lake, monkeypatch):
    index = DocumentIndex(spark, lake.path("index"), stamping(1), purge_share=1)
    index.refresh(frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(index.weights, "overwrite", None)
        index.refresh(frame(spark, DOCUMENT_SCHEMA, SECOND_BATCH))
    index.refresh(frame(spark, DOCUMENT_SCHEMA, SECOND_BATCH))
    assert_index_up_to_date(index)


def test_index_rejects_mismatched_encoder_or_chunker(spark, lake):
    path = lake.path("index")
    second_batch_df = frame(spark, DOCUMENT_SCHEMA, SECOND_BATCH)
    DocumentIndex(spark, path, stamping(1).encode).build(
        frame(spark, DOCUMENT_SCHEMA, FIRST_BATCH)
    )
    with pytest.raises(IndexMismatchError, match="encoder"):
        QuestionAnswerer.over(DocumentIndex(spark, path))
    with pytest.raises(IndexMismatchError, match="encoder"):
        DocumentIndex(spark, path, stamping(2).encode).refresh(second_batch_df)
    mismatched_chunker_index = DocumentIndex(
        spark, path, stamping(1).encode, Chunker(200)
    )
    QuestionAnswerer.over(mismatched_chunker_index)
    with pytest.raises(IndexMismatchError, match="chunker"):
        mismatched_chunker_index.refresh(second_batch_df)


def test_vector_store_rejects_mismatched_encoder(spark, lake):
    chunks = frame(spark, STORED_CHUNK_SCHEMA, [(1, "guide", 0, "pump", None)])
    VectorStore(spark, lake.path("store"), stamping(1)).rebuild_from(chunks)
    mismatched_store = VectorStore(spark, lake.path("store"))
    for operation in (mismatched_store.answerer, lambda: mismatched_store.add(chunks)):
        with pytest.raises(IndexMismatchError, match="stamping"):
            operation()
