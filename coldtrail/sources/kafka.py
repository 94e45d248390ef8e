"""Read and write Kafka through Spark's connector, using the ``log_records`` table schema.

Requires the ``spark-sql-kafka`` package on the classpath. Offsets and topic names are passed as connector options,
so they are collected to the driver; their number is bounded by the Kafka cluster's partition limit.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject, JavaPackage
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from coldtrail.policy import DEFAULT_POLICY

# Maps each log_records column to the corresponding connector column or expression.
CONNECTOR_COLUMNS = {
    "topic": "topic",
    "partition_no": "partition",
    "record_offset": "offset",
    "timestamp_ms": "unix_millis(timestamp)",
    "timestamp_type": "timestampType",
    "record_key": "key",
    "record_value": "value",
    "headers": "headers",
}


def from_connector(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in CONNECTOR_COLUMNS.items())
    )


def to_connector(records: DataFrame) -> DataFrame:
    """The columns that the connector writes. It cannot set timestamps, so ``x-original-timestamp`` keeps them."""
    sink_columns = ("topic", "partition_no", "record_key", "record_value", "headers")
    return records.selectExpr(
        *(f"{name} AS {CONNECTOR_COLUMNS[name]}" for name in sink_columns)
    )


def build_offset_range_options(watermarks: DataFrame) -> dict[str, str]:
    """Build options to read each partition from ``low_offset`` (inclusive) to ``high_offset`` (exclusive)."""
    starts, ends = {}, {}
    for row in watermarks.collect():
        starts.setdefault(row.topic, {})[row.partition_no] = row.low_offset
        ends.setdefault(row.topic, {})[row.partition_no] = row.high_offset
    assignment = {topic: sorted(partitions) for topic, partitions in starts.items()}
    options = {"assign": assignment, "startingOffsets": starts, "endingOffsets": ends}
    return {name: json.dumps(value, sort_keys=True) for name, value in options.items()}


def _join_topic_names(topics: DataFrame) -> str:
    return ",".join(sorted(row.topic for row in topics.collect()))


@dataclass(frozen=True)
class KafkaGroups:
    """Manage consumer group offsets with the bundled admin client, since the connector itself cannot commit offsets."""

    admin: JavaObject
    #: The ``org.apache.kafka`` JVM package.
    kafka: JavaPackage

    def commit(self, group_id: str, offsets: dict[tuple[str, int], int]) -> None:
        target_offsets = {
            self.kafka.common.TopicPartition(
                *tp
            ): self.kafka.clients.consumer.OffsetAndMetadata(offset)
            for tp, offset in offsets.items()
        }
        try:
            self.admin.alterConsumerGroupOffsets(group_id, target_offsets).all().get()
        except Py4JJavaError as error:
            logging.getLogger(__name__).warning(
                "group %s was not reset: %s", group_id, error.java_exception
            )

    def committed(self, group_id: str) -> dict[tuple[str, int], int]:
        offsets = (
            self.admin.listConsumerGroupOffsets(group_id)
            .partitionsToOffsetAndMetadata()
            .get()
        )
        return {
            (tp.topic(), tp.partition()): meta.offset()
            for tp, meta in offsets.items()
            if meta is not None
        }


@dataclass(frozen=True)
class KafkaCluster:
    spark: SparkSession
    bootstrap_servers: str
    #: Additional connector options, such as security settings.
    options: dict[str, str] = field(default_factory=dict)
    max_message_bytes: int = DEFAULT_POLICY.max_message_bytes
    #: Splits a large Kafka partition across multiple read tasks.
    records_per_task: int = 1_000_000

    def _options(self, **extra: str | int) -> dict:
        return (
            {
                "kafka.bootstrap.servers": self.bootstrap_servers,
                "includeHeaders": "true",
            }
            | extra
            | self.options
        )

    def _read(self, reader, **options: str) -> DataFrame:
        kafka_reader = reader.format("kafka").options(
            **self._options(maxRecordsPerPartition=self.records_per_task, **options)
        )
        return from_connector(kafka_reader.load())

    def scan(self, watermarks: DataFrame) -> DataFrame:
        """Read the records between the low and high watermarks. Fails on data loss instead of skipping offsets."""
        return self._read(self.spark.read, **build_offset_range_options(watermarks))

    def fetch(self, topics: DataFrame) -> DataFrame:
        return self._read(self.spark.read, subscribe=_join_topic_names(topics))

    def follow(self, topics: DataFrame) -> DataFrame:
        """Return a streaming DataFrame of the topics, starting from the earliest offsets."""
        return self._read(
            self.spark.readStream,
            subscribe=_join_topic_names(topics),
            startingOffsets="earliest",
        )

    @contextmanager
    def groups(self) -> Iterator[KafkaGroups]:
        kafka = self.spark._jvm.org.apache.kafka
        options = self._options().items()
        admin_config = {
            name.removeprefix("kafka."): value
            for name, value in options
            if name.startswith("kafka.")
        }
        with closing(kafka.clients.admin.AdminClient.create(admin_config)) as admin:
            yield KafkaGroups(admin, kafka)

    def send(self, records: DataFrame, batch_bytes: int) -> None:
        producer_options = {
            "kafka.acks": "all",
            "kafka.batch.size": batch_bytes,
            "kafka.enable.idempotence": "true",
            "kafka.max.request.size": self.max_message_bytes,
        }
        to_connector(records).write.format("kafka").options(
            **self._options(**producer_options)
        ).save()
