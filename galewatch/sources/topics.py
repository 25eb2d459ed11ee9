"""Kafka-backed and folder-backed topics that the feeds publish to and the risk jobs consume.

Both return ``message_id, key, value, arrived_at, source_id``. ``source_id`` identifies the stored
row that a message was built from, and is sent as metadata rather than in the payload.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galewatch import schemas
from galewatch.sources.files import ensure_folder, list_folder, path_exists, reveal
from galewatch.sources.inputs import stream_files

_STORED_MESSAGE_SCHEMA = f"{schemas.MESSAGE_SCHEMA}, source_id bigint"
_OFFSET_BITS = 44


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        """Append rows of ``key, value, source_id``. ``delivery_id`` identifies this set of messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, starting from its earliest message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, with one subfolder per delivery.

    Publishing is idempotent when a ``delivery_id`` is given.
    """

    path: str
    files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        records_df = messages_df.select(
            F.xxhash64("key").alias("message_id"),
            "key",
            "value",
            F.current_timestamp().alias("arrived_at"),
            "source_id",
        )
        land(records_df, self.path, delivery_id or uuid.uuid4().hex)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_STORED_MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, creating its folder if needed so a consumer can start before any producer."""
        ensure_folder(spark, self.path)
        return stream_files(
            spark, self.path, _STORED_MESSAGE_SCHEMA, self.files_per_batch
        )


def land(df: DataFrame, folder: str, delivery_id: str) -> None:
    """Write rows unchanged to a streaming source folder, unless this delivery has already been written."""
    target_path = f"{folder}/delivery-{delivery_id}"
    if not path_exists(df.sparkSession, f"{target_path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(target_path)


def land_atomically(df: DataFrame, folder: str) -> None:
    """Write rows atomically to a running stream's source folder, so they all arrive in one micro-batch."""
    delivery_name = f"delivery-{uuid.uuid4().hex}"
    df.write.parquet(f"{folder}/_{delivery_name}")
    reveal(df.sparkSession, f"{folder}/_{delivery_name}", f"{folder}/{delivery_name}")


def land_in_steps(df: DataFrame, folder: str, step_col: Column) -> Iterator[int]:
    """Like `land_atomically`, but with one delivery per integer value of ``step_col``, in ascending order.

    All rows are staged in a single write. Each step is yielded once its rows are visible to the stream.
    """
    spark = df.sparkSession
    delivery_name = f"delivery-{uuid.uuid4().hex}"
    staging_path = f"{folder}/_{delivery_name}"
    df.withColumn("step", step_col).hint("rebalance", "step").write.partitionBy(
        "step"
    ).parquet(staging_path)
    for step in sorted(
        int(name.partition("=")[2])
        for name in list_folder(spark, staging_path)
        if "=" in name
    ):
        reveal(spark, f"{staging_path}/step={step}", f"{folder}/{delivery_name}-{step}")
        yield step


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` connector on the classpath.

    ``client`` holds Kafka client properties without the ``kafka.`` prefix; see `scram_auth_options`.
    Delivery is at-least-once, so a retried write can produce duplicate messages.
    """

    servers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int | None = None

    def connection_options(self) -> dict[str, str]:
        client_config = {"bootstrap.servers": self.servers, **self.client}
        return {f"kafka.{key}": value for key, value in client_config.items()}

    def read_options(self) -> dict[str, str]:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**self.connection_options(), **options}

    def write_options(self) -> dict[str, str]:
        return {**self.connection_options(), "topic": self.name}

    def publish(self, messages_df: DataFrame, delivery_id: str | None = None) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(reader.load())


def scram_auth_options(username: str, password: str) -> dict[str, str]:
    """Client properties for a broker that asks for SCRAM-SHA-256 over TLS."""

    def quote(text: str) -> str:
        return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

    return {
        "security.protocol": "SASL_SSL",
        "sasl.mechanism": "SCRAM-SHA-256",
        "sasl.jaas.config": (
            "org.apache.kafka.common.security.scram.ScramLoginModule required"
            f" username={quote(username)} password={quote(password)};"
        ),
    }


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema of Spark's Kafka sink, with ``source_id`` as a header."""
    source_id = F.col("source_id").cast("string").cast("binary")
    header = F.struct(F.lit("source_id").alias("key"), source_id.alias("value"))
    return messages_df.select(
        "key", "value", F.when(source_id.isNotNull(), F.array(header)).alias("headers")
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    ``message_id`` combines the partition and offset, and ``arrived_at`` is the broker timestamp.
    """
    source_id = F.get(
        F.filter("headers", lambda header: header["key"] == "source_id"), 0
    )["value"]
    partition_prefix = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
    return records_df.select(
        (partition_prefix + F.col("offset")).alias("message_id"),
        "key",
        "value",
        F.col("timestamp").alias("arrived_at"),
        source_id.cast("string").try_cast("bigint").alias("source_id"),
    )
