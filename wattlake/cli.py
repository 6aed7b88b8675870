"""Validated meter readings and document search with citations on Spark. A rejected or blocked job exits with status 1."""

from __future__ import annotations

import importlib
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import schemas
from wattlake.errors import MissingInputError, WattlakeError
from wattlake.models.pretrained import resolve_encoder, resolve_scorer
from wattlake.operators.chunking import Chunker
from wattlake.operators.gate import QualityGate
from wattlake.operators.medallion import select_reading_columns
from wattlake.plans import ingest, lakehouse
from wattlake.plans.answering import QuestionAnswerer, store_answers
from wattlake.plans.audit import AuditLog
from wattlake.plans.indexing import DocumentIndex
from wattlake.plans.lake import Lake
from wattlake.plans.merged_table import MergeOnReadTable
from wattlake.plans.stages import STAGES, StagedRun
from wattlake.plans.vector_store import VectorStore
from wattlake.session import build_session
from wattlake.sources import documents
from wattlake.sources.datasets import read_input
from wattlake.sources.scratch import materialize
from wattlake.sources.standard_tables import FORMATS
from wattlake.sources.tables import Table, conform_to_schema
from wattlake.sources.topics import (
    ARRIVAL_ORDER,
    URL_SCHEME,
    KafkaTopic,
    open_destination,
)
from wattlake.streaming import documents as document_streams
from wattlake.streaming import monitors, readings
from wattlake.streaming.lakehouse import StreamingLakehouse
from wattlake.streaming.runner import StreamRunner, await_all

log = logging.getLogger("wattlake")

_EXTRACTORS = {"txt": documents.plain_text, "pdf": documents.extract_pdf_text}
_MERGE_KEYS = {"meter": lakehouse.METER_KEY, "reading": lakehouse.METER_READING_KEY}
_CHAINS = {
    "readings": StagedRun.run_readings,
    "gated": StagedRun.run_gated,
    "end-to-end": StagedRun.run_end_to_end,
}
_MONITORS = {
    "gate": lambda lake: monitors.GateMonitor(lake.gate_verdicts),
    "meters": lambda lake: monitors.MeterMonitor(lake.meter_status),
    "runs": lambda lake: monitors.RunMonitor(lake.run_status),
}

# Maps each streaming job to its source schema and a factory for the function that starts it.
_STREAMS = {
    "ingest": (
        schemas.FEED_RECORD_SCHEMA,
        lambda args, lake: partial(readings.stream_ingest, lake=lake),
    ),
    "silver": (
        schemas.MESSAGE_SCHEMA,
        lambda args, lake: partial(readings.stream_silver, lake=lake),
    ),
    "dedup": (
        schemas.LANDED_READING_SCHEMA,
        lambda args, lake: partial(readings.stream_bounded_dedup, lake=lake),
    ),
    "upsert": (
        schemas.CORRECTION_SCHEMA,
        lambda args, lake: partial(readings.stream_upsert, silver=lake.silver),
    ),
    "gold": (
        schemas.FEED_RECORD_SCHEMA,
        lambda args, lake: partial(readings.stream_gold, lake=lake),
    ),
    "hourly": (
        schemas.MESSAGE_SCHEMA,
        lambda args, lake: partial(readings.stream_hourly, lake=lake),
    ),
    "gate": (
        schemas.LANDED_READING_SCHEMA,
        lambda args, lake: _MONITORS["gate"](lake).start,
    ),
    "meters": (
        schemas.LANDED_READING_SCHEMA,
        lambda args, lake: _MONITORS["meters"](lake).start,
    ),
    "runs": (
        schemas.LINEAGE_EVENT_SCHEMA,
        lambda args, lake: _MONITORS["runs"](lake).start,
    ),
    "index": (
        schemas.DOCUMENT_SCHEMA,
        lambda args, lake: partial(
            document_streams.stream_index, index=_open_index(args)
        ),
    ),
    "answers": (
        schemas.QUESTION_SCHEMA,
        lambda args, lake: partial(
            document_streams.stream_answers,
            answerer=_build_answerer(args),
            answers=lake.answers,
        ),
    ),
}

_OPTIONS = {
    "--lake": {"help": "the folder that holds the tables"},
    "--feed": {"help": "raw JSON records"},
    "--readings": {"help": "typed readings as they landed"},
    "--corrections": {"help": "changes to merge into silver"},
    "--messages": {"help": "the readings topic: a path, or kafka://SERVERS/NAME"},
    "--dead-letters": {
        "help": "where rejected records go: a path, or kafka://SERVERS/NAME"
    },
    "--bronze": {"help": "another place for the bronze table than the lake"},
    "--silver": {"help": "another place for the silver table than the lake"},
    "--gold": {"help": "another place for the gold table than the lake"},
    "--table-format": {
        "choices": FORMATS,
        "help": "keep silver and gold in this format, for other tools to read",
    },
    "--audit": {"help": "the folder of an audit log, such as LAKE/audit"},
    "--destination": {
        "help": "where lineage events are published: a path, or kafka://SERVERS/NAME"
    },
    "--max-messages": {"type": int, "help": "stop after so many messages"},
    "--by": {
        "choices": _MERGE_KEYS,
        "default": "meter",
        "help": "what a correction must share with a stored row",
    },
    "--refuse-ambiguous": {
        "action": "store_true",
        "help": "fail if several corrections match one row",
    },
    "--max-null-ratio": {
        "type": float,
        "default": QualityGate.max_null_ratio,
        "help": "the gate's limit on nulls",
    },
    "--min-rows": {
        "type": int,
        "default": QualityGate.min_rows,
        "help": "the fewest rows that pass the gate",
    },
    "--documents": {"help": "a dataset of documents, or with --files a folder of them"},
    "--files": {
        "choices": _EXTRACTORS,
        "help": "read --documents as a folder of files with this extension",
    },
    "--chunk-size": {
        "type": int,
        "default": Chunker.size,
        "help": "the most characters in a chunk",
    },
    "--chunk-overlap": {
        "type": int,
        "default": Chunker.overlap,
        "help": "the most that repeat the chunk before",
    },
    "--encoder": {
        "help": "a saved .npz encoder, an ONNX folder or a model name; the same for indexing and asking"
    },
    "--scorer": {"help": "a saved .json scorer, an ONNX folder or a model name"},
    "--k": {
        "type": int,
        "default": QuestionAnswerer.k,
        "help": "how many chunks each retriever and their fusion keep",
    },
    "--top-n": {
        "type": int,
        "default": QuestionAnswerer.top_n,
        "help": "how many chunks an answer cites",
    },
    "--fusion-constant": {
        "type": int,
        "default": QuestionAnswerer.fusion_constant,
        "help": "damps the top ranks in fusion",
    },
    "--chunks": {"help": "the chunks of an existing vector store"},
    "--store": {"help": "the place of a vector store that is bound to its encoder"},
    "--refresh": {
        "action": "store_true",
        "help": "update the index with new editions instead of replacing it",
    },
    "--questions": {"help": "a dataset of questions"},
    "--ask": {
        "action": "append",
        "help": "a question whose answer is printed; may be repeated",
    },
    "--key": {"help": "names the run; under the same key, finished stages are skipped"},
    "--namespace": {
        "default": StagedRun.namespace,
        "help": "the installation's name in the audit log",
    },
    "--source": {
        "help": "a folder that files arrive in, or kafka://SERVERS/NAME for jobs that read messages"
    },
    "--batch-size": {
        "type": int,
        "help": "the most files, or messages of a topic, in one batch",
    },
    "--interval": {
        "help": "run until stopped with a batch every so often, such as '1 minute'; else drain and end"
    },
    "--free-after": {
        "type": float,
        "help": "remove what this run wrote once it has been replaced for so many hours",
    },
    "--output": {"help": "a new folder for the result, which is otherwise shown"},
    "--output-format": {
        "default": "parquet",
        "help": "any format that the session can write, such as delta",
    },
    "part": {"choices": [*_CHAINS, *STAGES], "help": "a whole chain or a single stage"},
    "job": {"choices": _STREAMS},
    "monitor": {"choices": _MONITORS},
    "table": {"help": "the path of a table"},
    "name": {
        "help": "a function of wattlake.queries, such as consumption.reading_gaps"
    },
    "data_dir": {"help": "a folder that holds each dataset as NAME.parquet"},
}
_RUN = ("--feed", "--corrections", "--documents", "--questions", "--key", "--namespace")
_TOPICS = ("--messages", "--dead-letters")
_SILVER = ("--silver", "--table-format")
_TABLES = (*_SILVER, "--gold")
_SEARCH = ("--scorer", "--k", "--top-n", "--fusion-constant")
_STREAM = ("--interval", "--batch-size", "--free-after")
_GATE = ("--max-null-ratio", "--min-rows")
_INDEX = ("--files", "--chunk-size", "--chunk-overlap", "--encoder")
_OUTPUT = ("--output", "--output-format")

_parser = ArgumentParser(prog="wattlake", description=__doc__)
_parser.add_argument(
    "--master", help="the Spark master, unless spark-submit has set it"
)
_parser.add_argument("--format", default="parquet", help="the format of input datasets")
_subparsers = _parser.add_subparsers(required=True, metavar="COMMAND")


def _register_command(
    name: str, required: Sequence[str], optional: Sequence[str] = ()
) -> Callable:
    def register(handler: Callable[[Namespace], None]) -> Callable[[Namespace], None]:
        parser = _subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*required, *optional):
            required_kwargs = (
                {"required": True}
                if option in required and option.startswith("--")
                else {}
            )
            parser.add_argument(option, **_OPTIONS[option], **required_kwargs)
        parser.set_defaults(run=handler)
        return handler

    return register


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    args.spark = build_session(args.master)
    try:
        args.run(args)
    except WattlakeError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _read_batch(args: Namespace, location: str | None, schema: str) -> DataFrame | None:
    """Read a Kafka topic, a wattlake table or plain files. Return None if no location is given."""
    if location is None:
        return None
    source = open_destination(args.spark, location)
    if isinstance(source, KafkaTopic):
        return source.read()
    if source.exists():
        return MergeOnReadTable(args.spark, location).read()
    return read_input(
        args.spark, location, schema, file_format=args.format, spread=True
    )


def _read_stream(args: Namespace, location: str, schema: str) -> DataFrame:
    source = open_destination(args.spark, location)
    if isinstance(source, KafkaTopic):
        return source.stream(args.batch_size)
    reader = args.spark.readStream.format(args.format).schema(schema)
    return (
        reader.option("maxFilesPerTrigger", args.batch_size)
        if args.batch_size
        else reader
    ).load(location)


def _read_documents(args: Namespace) -> DataFrame | None:
    if not (args.documents and args.files):
        return _read_batch(args, args.documents, schemas.DOCUMENT_SCHEMA)
    files_df = documents.scan_files(
        args.spark, args.documents, _EXTRACTORS[args.files], f"*.{args.files}"
    )
    return documents.to_documents(files_df)


def _open_lake(args: Namespace) -> Lake:
    get_arg = vars(args).get
    retention = (
        None if get_arg("free_after") is None else timedelta(hours=args.free_after)
    )
    table_options = {name: get_arg(name) for name in ("silver", "gold", "table_format")}
    lake = Lake(args.spark, args.lake, **table_options, free_after=retention)
    for name in ("messages", "dead_letters"):
        if get_arg(name):
            setattr(lake, name, open_destination(args.spark, get_arg(name)))
    return lake


def _build_quality_gate(args: Namespace) -> QualityGate:
    return QualityGate(args.max_null_ratio, args.min_rows)


def _open_index(args: Namespace) -> DocumentIndex:
    encoder = resolve_encoder(args.spark, args.encoder)
    chunker = Chunker(args.chunk_size, args.chunk_overlap)
    return DocumentIndex(args.spark, _open_lake(args).path("index"), encoder, chunker)


def _open_vector_store(args: Namespace) -> VectorStore:
    return VectorStore(
        args.spark, args.store, resolve_encoder(args.spark, args.encoder)
    )


def _get_search_settings(args: Namespace) -> dict:
    scorer = resolve_scorer(args.spark, args.scorer)
    return {
        "scorer": scorer,
        "k": args.k,
        "top_n": args.top_n,
        "fusion_constant": args.fusion_constant,
    }


def _build_answerer(args: Namespace) -> QuestionAnswerer:
    settings = _get_search_settings(args)
    return (
        _open_vector_store(args).answerer(**settings)
        if vars(args).get("store")
        else QuestionAnswerer.over(_open_index(args), **settings)
    )


def _write_or_show(args: Namespace, df: DataFrame) -> None:
    if args.output:
        df.write.format(args.output_format).save(args.output)
    else:
        df.show()


@_register_command("ingest", ["--feed", *_TOPICS])
def _run_ingest(args: Namespace) -> None:
    """Validate raw records, publish the valid ones as messages and dead-letter the rest."""
    destinations = (
        open_destination(args.spark, location)
        for location in (args.messages, args.dead_letters)
    )
    ingest.ingest(
        _read_batch(args, args.feed, schemas.FEED_RECORD_SCHEMA), *destinations
    )


@_register_command("consume", ["--messages"], ["--max-messages", *_OUTPUT])
def _run_consume(args: Namespace) -> None:
    """Replay the readings topic from its start and decode every message."""
    messages_df = _read_batch(args, args.messages, schemas.MESSAGE_SCHEMA)
    if args.messages.startswith(URL_SCHEME):
        # A live topic may grow between counting and decoding, so materialize it to read it only once.
        _write_or_show(
            args,
            ingest.consume(
                materialize(messages_df).frame, args.max_messages, ARRIVAL_ORDER
            ),
        )
    else:
        _write_or_show(args, ingest.consume(messages_df, args.max_messages))


@_register_command("replay-dead-letters", ["--lake"])
def _run_replay(args: Namespace) -> None:
    """Replay dead letters that are missing only the building, forward-filling it from the meter's previous record."""
    ingest.replay_dead_letters(_open_lake(args))


@_register_command("bronze", ["--lake", "--feed"], ["--bronze"])
def _run_bronze(args: Namespace) -> None:
    """Load raw records with ISO timestamp strings directly into bronze, quarantining schema mismatches."""
    lake = _open_lake(args)
    bronze = Table(args.spark, args.bronze) if args.bronze else lake.bronze
    lakehouse.load_records(
        _read_batch(args, args.feed, schemas.FEED_RECORD_SCHEMA),
        bronze,
        lake.misfit_records,
    )


@_register_command("silver", ["--lake", "--messages"], _SILVER)
def _run_silver(args: Namespace) -> None:
    """Rebuild silver from the readings topic."""
    lakehouse.build_silver_from_messages(
        _read_batch(args, args.messages, schemas.MESSAGE_SCHEMA), _open_lake(args)
    )


@_register_command("append", ["--lake", "--readings"], _SILVER)
def _run_append(args: Namespace) -> None:
    """Append rows to the silver table unchanged, failing on type mismatches or extra columns."""
    silver = _open_lake(args).silver
    incoming_df = conform_to_schema(
        args.spark.read.format(args.format).load(args.readings), silver.schema
    )
    log.info("appended %d rows", silver.append(incoming_df))


@_register_command(
    "merge", ["--lake", "--corrections"], [*_SILVER, "--by", "--refuse-ambiguous"]
)
def _run_merge(args: Namespace) -> None:
    """Merge corrections into the silver table."""
    corrections_df = select_reading_columns(
        _read_batch(args, args.corrections, schemas.CORRECTION_SCHEMA)
    )
    lakehouse.merge_into(
        _open_lake(args).silver,
        corrections_df,
        _MERGE_KEYS[args.by],
        latest_wins=not args.refuse_ambiguous,
    )


@_register_command("fold", ["--lake"], ["--silver"])
def _run_compact(args: Namespace) -> None:
    """Compact the silver table by rewriting it with its pending merge-on-read corrections applied."""
    log.info("rewrote %d rows", _open_lake(args).silver.fold())


@_register_command("gate", ["--lake"], [*_SILVER, *_GATE])
def _run_gate(args: Namespace) -> None:
    """Run the quality gate on the silver table and fail if it does not pass."""
    log.info(
        "the gate passed: %s",
        _build_quality_gate(args).enforce(_open_lake(args).silver.read()).asDict(),
    )


@_register_command("gold", ["--lake"], _TABLES)
def _run_gold(args: Namespace) -> None:
    """Aggregate the silver table into gold."""
    lake = _open_lake(args)
    log.info("gold holds %d buildings", lakehouse.build_gold(lake.silver, lake.gold))


@_register_command("lakehouse", ["--lake", "--readings", "--corrections"], _TABLES)
def _run_lakehouse(args: Namespace) -> None:
    """Load typed readings into bronze and silver, merge corrections and publish gold."""
    landed_df = _read_batch(args, args.readings, schemas.LANDED_READING_SCHEMA)
    lakehouse.run_lakehouse(
        landed_df,
        _read_batch(args, args.corrections, schemas.CORRECTION_SCHEMA),
        _open_lake(args),
    )


@_register_command("promote", ["--lake", "--readings"], [*_TABLES, *_GATE])
def _run_promote(args: Namespace) -> None:
    """Build silver and gold from the batches that pass the quality gate, and quarantine the rest."""
    lakehouse.promote_passing_batches(
        _read_batch(args, args.readings, schemas.LANDED_READING_SCHEMA),
        _open_lake(args),
        _build_quality_gate(args),
    )


@_register_command("index", ["--lake", "--documents"], ["--refresh", *_INDEX])
def _run_index(args: Namespace) -> None:
    """Chunk, embed and index documents."""
    (DocumentIndex.refresh if args.refresh else DocumentIndex.build)(
        _open_index(args), _read_documents(args)
    )


@_register_command("reembed", ["--chunks", "--store"], ["--encoder"])
def _run_reembed(args: Namespace) -> None:
    """Re-embed a vector store with another encoder, dropping duplicate chunks left by repeated indexing."""
    log.info(
        "the store holds %d chunks",
        _open_vector_store(args).rebuild_from(
            _read_batch(args, args.chunks, schemas.STORED_CHUNK_SCHEMA)
        ),
    )


@_register_command(
    "answer",
    ["--lake"],
    ["--questions", "--ask", "--documents", "--store", *_SEARCH, *_INDEX],
)
def _run_answer(args: Namespace) -> None:
    """Write answers with citations from a vector store or the lake's index, which is rebuilt first if documents are given."""
    if args.ask:
        questions_df = args.spark.range(1).select(
            F.posexplode(F.lit(args.ask)).alias("query_id", "question")
        )
    elif args.questions:
        questions_df = _read_batch(args, args.questions, schemas.QUESTION_SCHEMA)
    else:
        raise MissingInputError("give --questions or --ask")
    if args.documents:
        _open_index(args).build(_read_documents(args))
    lake = _open_lake(args)
    log.info(
        "stored %d answers in %s",
        store_answers(_build_answerer(args), questions_df, lake),
        lake.answers.path,
    )
    if args.ask:
        print(
            *(
                row.answer
                for row in lake.answers.read().orderBy("query_id").take(len(args.ask))
            ),
            sep="\n",
        )


@_register_command(
    "run", ["part", "--lake"], [*_RUN, *_SEARCH, *_TOPICS, *_TABLES, *_GATE, *_INDEX]
)
def _run_stages(args: Namespace) -> None:
    """Run a pipeline of audited, resumable stages, or a single stage."""
    run = StagedRun(
        _open_lake(args),
        feed=_read_batch(args, args.feed, schemas.FEED_RECORD_SCHEMA),
        corrections=_read_batch(args, args.corrections, schemas.CORRECTION_SCHEMA),
        documents=_read_documents(args),
        questions=_read_batch(args, args.questions, schemas.QUESTION_SCHEMA),
        gate=_build_quality_gate(args),
        index=_open_index(args),
        search=_get_search_settings(args),
        namespace=args.namespace,
        **({"key": args.key} if args.key else {}),
    )
    if args.part in _CHAINS:
        _CHAINS[args.part](run)
    else:
        run.run_stage(args.part)


@_register_command("publish-audit", ["--audit", "--destination"])
def _run_publish_audit(args: Namespace) -> None:
    """Publish an audit log's unpublished events for a lineage catalogue."""
    published_count = AuditLog(args.spark, args.audit).publish(
        open_destination(args.spark, args.destination)
    )
    log.info("published %d events", published_count)


@_register_command(
    "stream", ["job", "--lake", "--source"], [*_STREAM, *_SEARCH, *_TOPICS, *_INDEX]
)
def _run_stream(args: Namespace) -> None:
    """Start or resume a streaming job, storing its checkpoints in the lake."""
    (schema, job_factory), lake = _STREAMS[args.job], _open_lake(args)
    runner = StreamRunner(lake.path(f"progress/{args.job}"), args.interval)
    await_all(job_factory(args, lake)(_read_stream(args, args.source, schema), runner))


@_register_command(
    "live", ["--lake", "--feed", "--corrections"], ["--silver", "--gold", *_STREAM]
)
def _run_live(args: Namespace) -> None:
    """Keep silver and gold up to date by streaming raw records and corrections concurrently from their directories."""
    lake = _open_lake(args)
    feed_df = _read_stream(args, args.feed, schemas.FEED_RECORD_SCHEMA)
    corrections_df = _read_stream(args, args.corrections, schemas.CORRECTION_SCHEMA)
    await_all(
        StreamingLakehouse(lake).start(
            feed_df,
            corrections_df,
            StreamRunner(lake.path("progress/live"), args.interval),
        )
    )


@_register_command("status", ["monitor", "--lake"], _OUTPUT)
def _run_status(args: Namespace) -> None:
    """Show the current results of a monitoring stream."""
    _write_or_show(args, _MONITORS[args.monitor](_open_lake(args)).read())


@_register_command("backfill", ["--lake"])
def _run_backfill(args: Namespace) -> None:
    """Backfill the late readings that the dedup stream diverted."""
    log.info("added %d late readings", readings.backfill_late(_open_lake(args)))


@_register_command("export", ["table"], _OUTPUT)
def _run_export(args: Namespace) -> None:
    """Show a table, or export its current rows for other tools."""
    _write_or_show(args, MergeOnReadTable(args.spark, args.table).read())


@_register_command("query", ["name", "data_dir"], _OUTPUT)
def _run_query(args: Namespace) -> None:
    """Run a predefined query over a directory of datasets."""
    module_name, _, function_name = args.name.rpartition(".")
    try:
        query = getattr(
            importlib.import_module(f"wattlake.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as exc:
        raise MissingInputError(f"there is no query {args.name}") from exc
    _write_or_show(args, query(args.spark, args.data_dir))
