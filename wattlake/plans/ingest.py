"""Publish the raw feed to the readings topic, consume that topic, and replay dead letters."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators import validation
from wattlake.operators.intake import take_first_messages
from wattlake.operators.recovery import DEAD_LETTER_KEY, recover_buildings
from wattlake.plans.lake import Lake
from wattlake.schemas import READING_COLUMNS
from wattlake.sources.scratch import cached, materialize
from wattlake.sources.tables import Table, WriteId
from wattlake.sources.topics import Destination

log = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    """Number of records written to each destination."""

    accepted: int
    rejected: int


def ingest(
    feed: DataFrame,
    messages: Destination,
    dead_letters: Destination,
    write_id: WriteId | None = None,
) -> IngestCounts:
    """Validate raw records once and route each to exactly one destination, as a keyed message or a dead letter.

    All records in a load share one timestamp, stored as ``broker_ts`` or ``failed_at``. It distinguishes loads that
    reuse a ``seq``.
    """
    loaded_at, metadata = datetime.now(UTC), {}
    if isinstance(messages, Table):
        if messages.has_applied(write_id) and "loaded_at" in messages.notes:
            loaded_at = datetime.fromisoformat(messages.notes["loaded_at"])
        metadata = {"loaded_at": loaded_at.isoformat()}
    with cached(
        validation.select_routing_columns(validation.validate(feed))
    ) as validated:
        encoded_messages = validation.encode_messages(
            validation.accepted(validated), at=loaded_at
        )
        counts = IngestCounts(
            messages.append(encoded_messages, write_id, **metadata),
            dead_letters.append(
                validation.dead_letters(validated, at=loaded_at), write_id
            ),
        )
    log.info("accepted %d records and rejected %d", *counts)
    return counts


def consume(
    messages: DataFrame,
    max_messages: int | None = None,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Decode a topic from its earliest message, up to ``max_messages`` if given, and log the message count."""
    batch = (
        take_first_messages(messages, max_messages, order) if max_messages else messages
    )
    log.info("consuming %d messages", batch.count())
    return validation.decode_messages(batch).select(
        "seq", "meter_key", "status", *READING_COLUMNS
    )


def combine_routed_records(messages: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Union both outputs of ``ingest``, decoding the messages and labeling each row with its ``destination``."""
    readings = validation.decode_messages(messages).select(
        "seq", F.lit("readings").alias("destination"), "meter_key", *READING_COLUMNS
    )
    rejected = dead_letters.select(
        "seq", F.lit("dead_letter").alias("destination"), "data", "error"
    )
    return readings.unionByName(rejected, allowMissingColumns=True)


def replay_dead_letters(lake: Lake) -> DataFrame:
    """Publish the dead letters that ``recover_buildings`` can repair, keep the rest, and return the outcome of each.

    Recoveries are recorded first, so that recovered messages are never used as donors for other repairs and an
    interrupted replay is safe to retry.
    """
    write_id = WriteId("dead-letter-replay", lake.dead_letters.version)
    valid_messages = validation.decode_messages(lake.messages.read()).filter(
        F.col("status") == "ok"
    )
    message_key = ["broker_ts", "seq"]
    if lake.recoveries.exists():
        valid_messages = valid_messages.join(
            lake.recoveries.read(), message_key, "left_anti"
        )
    outcomes = materialize(
        recover_buildings(lake.dead_letters.read(), valid_messages)
    ).frame
    recovered = outcomes.filter("recovered").withColumnRenamed("failed_at", "broker_ts")
    lake.recoveries.append(recovered.select(*message_key, "donor_seq"), write_id)
    published_count = lake.messages.append(
        validation.encode_messages(recovered, at=F.col("broker_ts")), write_id
    )
    lake.dead_letters.rewrite(
        lambda df: df.join(recovered, list(DEAD_LETTER_KEY), "left_anti")
    )
    log.info("recovered %d dead letters", published_count)
    return outcomes.drop("data", "failed_at")
