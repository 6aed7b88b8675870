import json
import os
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support import assert_rows_equal, at, frame
from wattlake.errors import AmbiguousInputError, MissingInputError
from wattlake.plans import ingest
from wattlake.plans.indexing import DocumentIndex
from wattlake.schemas import FEED_RECORD_SCHEMA
from wattlake.session import run_concurrently
from wattlake.sources import documents, files
from wattlake.sources.datasets import read_dataset, read_input
from wattlake.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_block
from wattlake.sources.topics import KafkaTopic, open_destination


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(MissingInputError, match="reading_feed"):
        read_dataset(spark, str(tmp_path), "reading_feed")
    with pytest.raises(MissingInputError, match="no folder"):
        documents.scan_files(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_read_input_supports_non_parquet_formats(spark, tmp_path, file_format):
    rows = [(1, at(1), '{"a": "é"}')]
    path = str(tmp_path / "feed")
    frame(spark, FEED_RECORD_SCHEMA, rows).write.format(file_format).save(path)
    assert_rows_equal(
        read_input(spark, path, FEED_RECORD_SCHEMA, file_format=file_format), rows
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    paths = materialize(spark.range(3)).frame.inputFiles()
    assert paths and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in paths)


def test_scratch_block_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3)).frame
    with scratch_block(spark):
        (inner_path,) = run_concurrently(
            spark, lambda: materialize(outer_df).frame.inputFiles()[0]
        )
        assert files.exists(spark, inner_path)
    assert not files.exists(spark, inner_path) and outer_df.count() == 3


def test_to_pages_preserves_text_file_content(spark, tmp_path):
    (tmp_path / "inner").mkdir()
    (tmp_path / "inner" / "-7.txt").write_bytes(" a\r\n😀\f\fb\f".encode())
    pages_df = documents.to_pages(
        documents.scan_files(spark, str(tmp_path), numbered=True)
    ).drop("file_path")
    assert_rows_equal(
        pages_df,
        [(-7, 0, " a\r\n😀", 5), (-7, 1, "", 0), (-7, 2, "b", 1), (-7, 3, "", 0)],
    )


def test_files_with_same_name_stay_distinct_after_refresh(spark, lake, tmp_path):
    folder = tmp_path / "files"
    index = DocumentIndex(spark, lake.path("index"))
    for subject in ("boilers", "payroll"):
        (folder / subject).mkdir(parents=True)
        (folder / subject / "2024.txt").write_text(subject)
        os.utime(folder / subject / "2024.txt", (1000, 1000))
    index.refresh(documents.to_documents(documents.scan_files(spark, str(folder))))
    assert index.read().chunks.select("chunk_id").distinct().count() == 2
    (folder / "boilers" / "2024.txt").write_text("new boilers")
    index.refresh(documents.to_documents(documents.scan_files(spark, str(folder))))
    assert_rows_equal(
        index.read().chunks.select("chunk_text"), [("new boilers",), ("payroll",)]
    )
    with pytest.raises(AmbiguousInputError, match="same number"):
        documents.scan_files(spark, str(folder), numbered=True)


def test_corrupt_pdf_does_not_fail_scan(spark, tmp_path):
    # Stub out pypdf. The files below are not real PDFs, so only the stub can read them.
    stub_source = """
        class Page(str):
            extract_text = str.strip

        class PdfReader:
            def __init__(self, stream):
                self.pages = [Page(text) for text in stream.read().decode().split("|")]
    """
    (tmp_path / "pypdf.py").write_text(textwrap.dedent(stub_source))
    spark.sparkContext.addPyFile(str(tmp_path / "pypdf.py"))
    (tmp_path / "1.pdf").write_bytes(b"first\fpage|second")
    (tmp_path / "2.pdf").write_bytes(b"\xff")
    scanned_df = documents.scan_files(
        spark, str(tmp_path), documents.extract_pdf_text, "*.pdf", numbered=True
    )
    assert_rows_equal(
        documents.to_documents(scanned_df).select("doc_id", "body"),
        [(1, "first\npage\fsecond"), (2, None)],
    )


@pytest.fixture
def topic_at(spark):
    """Return a topic factory backed by a fake Kafka connector that stores each topic in a local file."""

    class FileTopic(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def reader(self, schema):
            return Reader(
                Path(self.options["kafka.bootstrap.servers"], self.options["subscribe"])
            )

        def writer(self, schema, overwrite):
            return Writer(
                Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
            )

    class Reader(DataSourceReader):
        def __init__(self, path):
            self.path = path

        def read(self, partition):
            for offset, record in enumerate(
                map(json.loads, self.path.read_text().splitlines())
            ):
                yield record["key"].encode(), record["value"].encode(), 1, offset, None

    class Writer(DataSourceWriter):
        def __init__(self, path):
            self.path = path

        def write(self, rows):
            records = (
                {name: value.decode() for name, value in row.asDict().items()}
                for row in rows
            )
            self.path.write_text("\n".join(map(json.dumps, records)))
            return WriterCommitMessage()

    spark.dataSource.register(FileTopic)
    return lambda path: KafkaTopic(
        spark, str(path.parent), path.name, connector="FileTopic"
    )


def test_ingest_and_consume_support_kafka_topics(spark, topic_at, tmp_path):
    valid_payload = '{"meter_id": "M1", "building": "Hall", "consumption_kwh": "2", "timestamp": "2026-03-02 01:00:00"}'
    feed_df = frame(
        spark,
        FEED_RECORD_SCHEMA,
        [(1, at(), valid_payload), (2, at(), "[]"), (3, at(), valid_payload)],
    ).coalesce(1)
    assert ingest.ingest(
        feed_df, topic_at(tmp_path / "readings"), topic_at(tmp_path / "rejects")
    ) == (2, 1)
    consumed_df = ingest.consume(topic_at(tmp_path / "readings").read())
    assert_rows_equal(
        consumed_df,
        [(seq, "M1", "ok", "M1", "Hall", 2.0, at(1)) for seq in (1, 65_537)],
    )
    dead_letter = json.loads((tmp_path / "rejects").read_text())
    assert list(dead_letter) == ["value"] and list(
        json.loads(dead_letter["value"])
    ) == ["seq", "data", "error", "failed_at"]


def test_open_destination_parses_kafka_uri(spark):
    topic = open_destination(
        spark, "kafka://one.example:9092,two.example:9092/readings"
    )
    assert (topic.servers, topic.name) == (
        "one.example:9092,two.example:9092",
        "readings",
    )
    with pytest.raises(ValueError):
        open_destination(spark, "kafka://readings")
