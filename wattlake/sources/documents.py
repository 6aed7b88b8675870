"""Read a directory of document files and extract the text of each page."""

from __future__ import annotations

import io
import logging
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.errors import AmbiguousInputError, MissingInputError
from wattlake.functions.text import PAGE_BREAK
from wattlake.sources import files

Extractor = Callable[[Column], Column]
"""Maps a binary file content column to an array of page texts, or to null if the file cannot be read."""


def plain_text(content: Column) -> Column:
    """Decode UTF-8 text and split it into pages on form feeds. This is the default extractor."""
    return F.split(F.make_valid_utf8(content.cast("string")), PAGE_BREAK)


def make_python_extractor(
    read_pages: Callable[[bytes], Sequence[str] | None],
) -> Extractor:
    """Create an Arrow UDF extractor from a Python function that parses a file's bytes into page texts."""

    def extract(content: Column) -> Column:
        @F.arrow_udf("array<string>")
        def extract_pages(contents: pa.Array) -> pa.Array:
            return pa.array(
                [read_pages(data.as_py()) for data in contents], pa.list_(pa.string())
            )

        return extract_pages(content)

    return extract


def _read_pdf(content: bytes) -> list[str] | None:
    from pypdf import PdfReader

    try:
        return [page.extract_text() for page in PdfReader(io.BytesIO(content)).pages]
    except Exception as exc:
        logging.getLogger("wattlake").warning("could not read a PDF file: %s", exc)
        return None


extract_pdf_text = make_python_extractor(_read_pdf)
"""Extract the text of each PDF page. Requires ``pypdf`` on the executors; a corrupt file does not fail the scan."""


def scan_files(
    spark: SparkSession,
    directory: str,
    extractor: Extractor = plain_text,
    pattern: str = "*",
    *,
    numbered: bool = False,
) -> DataFrame:
    """Recursively scan a directory and return one row per matching file, with null ``pages`` for unreadable files.

    ``doc_id`` is a hash of the file's relative path and modification time. If ``numbered`` is set, it is parsed from
    the file name instead, and ``AmbiguousInputError`` is raised unless all file names are unique integers.
    """
    if not files.exists(spark, directory):
        raise MissingInputError(f"there is no folder at {directory}")
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(directory)
    )
    if numbered:
        doc_id = F.regexp_extract("path", r"/(-?\d+)(?:\.[^./]*)?$", 1).try_cast("long")
        _validate_doc_ids(files_df.select(doc_id.alias("doc_id"), "path"))
    else:
        doc_id = F.xxhash64(
            F.substr("path", F.lit(len(files.qualify_path(spark, directory)) + 1)),
            "modificationTime",
        )
    return files_df.select(
        doc_id.alias("doc_id"),
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("loaded_at"),
        extractor(F.col("content")).alias("pages"),
    )


def _validate_doc_ids(files_df: DataFrame) -> None:
    paths_by_id = files_df.groupBy("doc_id").agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    invalid_row = paths_by_id.filter(
        F.col("doc_id").isNull() | (F.col("one") != F.col("other"))
    ).first()
    if invalid_row:
        reason = (
            "is not named by a number"
            if invalid_row.doc_id is None
            else f"has the same number as {invalid_row.other}"
        )
        raise AmbiguousInputError(f"{invalid_row.one} {reason}")


def to_pages(files_df: DataFrame) -> DataFrame:
    """Explode the output of ``scan_files`` into one row per zero-indexed ``page``, with its text and length."""
    pages = files_df.select(
        "doc_id", "file_path", F.posexplode("pages").alias("page", "page_text")
    )
    return pages.withColumn("n_chars", F.length("page_text"))


def to_documents(files_df: DataFrame) -> DataFrame:
    """Convert the output of ``scan_files`` to the document schema used for indexing, joining pages with form feeds."""
    pages = F.transform(
        "pages", lambda page: F.replace(page, F.lit(PAGE_BREAK), F.lit("\n"))
    )
    return files_df.select(
        "doc_id",
        "file_path",
        "loaded_at",
        F.array_join(pages, PAGE_BREAK).alias("body"),
    )
