"""Message brokers backed by Kafka or a Parquet folder. Both return messages with the ``schemas.MESSAGE`` schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake.listing import file_stream_options
from tillhouse.schemas import MESSAGE
from tillhouse.settings import Settings
from tillhouse.sources.parquet import stream_parquet

_MESSAGES_PER_TASK = 1_000_000
KAFKA_DEFAULTS = {
    "startingOffsets": "earliest",
    "maxOffsetsPerTrigger": "100000000",
    # A hot key skews messages into one Kafka partition. This splits reading that partition across many tasks.
    "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
}


class Broker(Protocol):
    """Interface that the topic jobs use to consume and publish messages."""

    def stream(
        self, spark: SparkSession, topic: str, tasks_per_batch: int | None = None
    ) -> DataFrame:
        """Stream a topic from its earliest message. ``tasks_per_batch`` caps the micro-batch size, in tasks."""

    def publish(self, topic: str, messages_df: DataFrame) -> None:
        """Append rows of ``msg_key`` and ``msg_value`` to a topic, preserving existing messages."""


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster accessed through Spark's Kafka connector.

    Attributes:
        options: Connector options: ``kafka.bootstrap.servers``, and the SASL settings where needed.
        names: Mapping from logical topic name to Kafka topic name, where they differ.
    """

    options: Mapping[str, str] = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, topic: str, tasks_per_batch: int | None = None
    ) -> DataFrame:
        options = {
            **KAFKA_DEFAULTS,
            **self.options,
            "subscribe": self.names.get(topic, topic),
        }
        if tasks_per_batch:
            max_offsets = int(options["maxOffsetsPerTrigger"])
            options["maxOffsetsPerTrigger"] = str(
                min(tasks_per_batch * _MESSAGES_PER_TASK, max_offsets)
            )
        records_df = spark.readStream.load(format="kafka", **options)
        return records_df.select(
            *(F.col(name.removeprefix("msg_")).alias(name) for name in MESSAGE.names)
        )

    def publish(self, topic: str, messages_df: DataFrame) -> None:
        records_df = messages_df.selectExpr("msg_key AS key", "msg_value AS value")
        records_df.write.save(
            format="kafka",
            mode="append",
            **self.options,
            topic=self.names.get(topic, topic),
        )


@dataclass(frozen=True)
class FolderBroker:
    """A Parquet table of messages, used as a topic archive or as a substitute for a Kafka cluster.

    Messages published here have no partition or offset, because only a real broker assigns those.
    """

    path: str
    batch_bytes: int = Settings.batch_bytes

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from all topics."""
        return spark.read.schema(MESSAGE).parquet(self.path, recursiveFileLookup=True)

    def stream(
        self, spark: SparkSession, topic: str, tasks_per_batch: int | None = None
    ) -> DataFrame:
        options = {
            **file_stream_options(self.batch_bytes, tasks_per_batch),
            "recursiveFileLookup": "true",
        }
        return stream_parquet(spark, self.path, MESSAGE, **options).filter(
            F.col("topic") == topic
        )

    def publish(self, topic: str, messages_df: DataFrame) -> None:
        records_df = messages_df.withColumns(
            {"topic": F.lit(topic), "msg_timestamp": F.current_timestamp()}
        )
        records_df.write.parquet(f"{self.path}/{topic}", mode="append")
