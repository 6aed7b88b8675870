"""Kafka topics as message sources and sinks. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.json_values import to_json_text
from wattlake.sources.tables import Table, WriteId

URL_SCHEME = "kafka://"
ARRIVAL_ORDER = ("broker_ts", "seq")

_PARTITION_BITS = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic usable in place of a message or dead-letter table. ``options`` are passed to the connector.

    ``seq`` encodes a message's offset and partition. Messages are keyed by meter, so ``seq`` orders the duplicates of
    a reading by arrival. Use ``ARRIVAL_ORDER`` to order messages across partitions.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset as a batch."""
        return self._load(self.spark.read)

    def stream(self, batch_size: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, with at most ``batch_size`` per micro-batch."""
        reader = self.spark.readStream
        return self._load(
            reader.option("maxOffsetsPerTrigger", batch_size) if batch_size else reader
        )

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> int:
        """Publish message rows unchanged, and any other rows as JSON without a key. Return the number published.

        Delivery is at-least-once because a topic cannot track ``write_id``. The silver layer removes the duplicates.
        """
        if "msg_value" in df.columns:
            records_df = df.select(
                F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
            )
        else:
            records_df = df.select(
                to_json_text(F.struct(*df.columns)).cast("binary").alias("value")
            )
        observation = Observation()
        writer = (
            records_df.observe(observation, F.count("*").alias("rows"))
            .write.format(self.connector)
            .mode("append")
        )
        writer.options(**self._settings(topic=self.name)).save()
        return observation.get["rows"]

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def _load(self, reader) -> DataFrame:
        options = self._settings(subscribe=self.name, startingOffsets="earliest")
        records_df = reader.format(self.connector).options(**options).load()
        return records_df.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("broker_ts"),
        )


Destination = Table | KafkaTopic


def open_destination(spark: SparkSession, location: str) -> Destination:
    """Return a ``KafkaTopic`` for a ``kafka://SERVERS/NAME`` URL, or a ``Table`` for any other location."""
    if not location.startswith(URL_SCHEME):
        return Table(spark, location)
    servers, _, name = location.removeprefix(URL_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(
            f"a topic is written as {URL_SCHEME}SERVERS/NAME, not as {location}"
        )
    return KafkaTopic(spark, servers, name)
