"""Topics of JSON posts. All implementations return messages in the ``schemas.MESSAGES`` schema."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, localtimestamp, monotonically_increasing_id

from labelloop import folders, schemas
from labelloop.functions.messages import encode_post

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 65_536
# Spark's readers ignore folders whose name starts with an underscore.
_FIRST_IDS_FOLDER = "_first-ids"


class Topic(Protocol):
    """An interface for publishing and consuming posts."""

    def publish(self, posts: DataFrame) -> None:
        """Publish one message per row, blocking until all are stored."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch DataFrame."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic for deployments without a broker. Supports one producer at a time."""

    location: str
    files_per_batch: int = 1000

    def publish(self, posts: DataFrame) -> None:
        next_id = self._next_id(posts.sparkSession)
        messages = posts.select(
            (monotonically_increasing_id() + next_id).alias("message_id"),
            localtimestamp().alias("sent_at"),
            localtimestamp().alias("arrived_at"),
            encode_post().alias("payload"),
        )
        messages.write.parquet(self.location, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(schemas.MESSAGES).parquet(self._created(spark))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, **folders.ANY_FILE_AGE
        )
        return reader.schema(schemas.MESSAGES).parquet(self._created(spark))

    def _next_id(self, spark: SparkSession) -> int:
        """Return the next id and save it as a high-water mark so later scans skip older rows."""
        file_system, marker_glob = folders.locate(
            spark, f"{self.location}/{_FIRST_IDS_FOLDER}/*"
        )
        names = [
            marker.getPath().getName()
            for marker in file_system.globStatus(marker_glob) or []
        ]
        high_water_mark = max(map(int, names), default=0)
        recent = self.read(spark).filter(col("message_id") >= high_water_mark)
        next_id = recent.selectExpr(
            f"coalesce(max(message_id) + 1, {high_water_mark})"
        ).first()[0]
        file_system.mkdirs(
            folders.locate(spark, f"{self.location}/{_FIRST_IDS_FOLDER}/{next_id}")[1]
        )
        return next_id

    def _created(self, spark: SparkSession) -> str:
        file_system, path = folders.locate(spark, self.location)
        file_system.mkdirs(path)
        return self.location


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Messages are keyed by post id, so all versions of a post share a partition and keep their order.
    """

    servers: str
    name: str
    messages_per_batch: int = 10_000_000

    def publish(self, posts: DataFrame) -> None:
        key = col("id").cast("string")
        records = posts.select(key.alias("key"), encode_post().alias("value"))
        records.write.save(format="kafka", topic=self.name, **self._connection())

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", subscribe=self.name, **self._connection())
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        records = spark.readStream.load(
            format="kafka",
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=self.messages_per_batch,
            **self._connection(),
        )
        return from_kafka_records(records)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique ids that increase within each partition."""
    return records.selectExpr(
        f"`offset` * {_MAX_KAFKA_PARTITIONS} + `partition` AS message_id",
        "CAST(IF(timestampType = 0, `timestamp`, NULL) AS timestamp_ntz) AS sent_at",
        "CAST(`timestamp` AS timestamp_ntz) AS arrived_at",
        "CAST(value AS string) AS payload",
    )


def resolve_topic(address: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://<servers>/<name>``, otherwise a ``FolderTopic``."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}<servers>/<name>, got {address}")
    return KafkaTopic(servers, name)
