"""A partitioned topic kept in a shared folder, with ordered appends and consumers that resume.

Each append is one folder of Parquet files in the broker's column layout: ``partition``,
``offset``, ``key`` and ``value``.  Offsets count from 0 in every partition, without gaps, on
through all appends.  A consumer's position is the next offset of each partition; it is stored
after every poll.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.ordered import running_aggregates
from streamtables.sources.tables import if_written

MESSAGES = "partition int, offset long, key string, value string, append int"
POSITIONS = "partition int, next long, poll int"


class TopicLog:
    """One topic under ``folder``; one writer may append at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _stored(self, path: str, schema: str) -> DataFrame:
        found = if_written(lambda: self.spark.read.schema(schema).parquet(f"{self.folder}/{path}"))
        return self.spark.createDataFrame([], schema) if found is None else found

    def end_offsets(self) -> DataFrame:
        """The next offset of each partition: one row for each that has messages."""
        return self._stored("ends", "partition int, next long, append int").groupBy("partition").agg(F.max("next").alias("next"))

    def append(self, messages: DataFrame, order: Sequence[str], append: int) -> None:
        """Append ``messages`` (``partition``, ``key``, ``value`` and the columns of ``order``) to their partitions.

        Within a partition they stand in ``order``, which must tell all messages apart.  Appends are
        numbered by the caller; an append that failed is replaced by one with its number.
        """
        numbered = running_aggregates(messages, ["partition"], order, {"_n": ("count", F.lit(1))})
        ends = self._stored("ends", "partition int, next long, append int").where(F.col("append") < append).groupBy("partition").agg(F.max("next").alias("next"))
        # ``ends`` has one row for each partition of the topic.
        placed = numbered.join(F.broadcast(ends), "partition", "left").select(
            "partition", (F.coalesce("next", F.lit(0)) + F.col("_n") - 1).alias("offset"), "key", "value")
        path = f"{self.folder}/messages/append={append}"
        placed.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset").write.mode("overwrite").parquet(path)
        # The append counts once its ends are written.
        written = self.spark.read.schema(placed.schema).parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("next"))
        written.write.mode("overwrite").parquet(f"{self.folder}/ends/append={append}")

    def read(self, start: DataFrame) -> DataFrame:
        """Messages from the offsets in ``start`` (``partition``, ``next``) on; from 0 where it has none."""
        ends = self.end_offsets().withColumnRenamed("next", "_end")
        stored = self._stored("messages", MESSAGES).join(F.broadcast(ends), "partition").join(F.broadcast(start), "partition", "left")
        fresh = (F.col("offset") >= F.coalesce("next", F.lit(0))) & (F.col("offset") < F.col("_end"))
        return stored.where(fresh).select("partition", "offset", "key", "value")


class Consumer:
    """Reads a topic on from where it stopped, whatever session it runs in."""

    def __init__(self, topic: TopicLog, name: str) -> None:
        self.topic = topic
        self.path = f"consumers/{name}"

    def positions(self, before: int | None = None) -> DataFrame:
        """The next offset to read of each partition."""
        stored = self.topic._stored(f"{self.path}/positions", POSITIONS)
        upto = F.lit(True) if before is None else F.col("poll") < before
        return stored.where(upto).groupBy("partition").agg(F.max("next").alias("next"))

    def poll(self, poll: int) -> DataFrame:
        """Take all new messages into poll number ``poll`` and move on; a repeated poll takes the same place."""
        path = f"{self.topic.folder}/{self.path}"
        self.topic.read(self.positions(before=poll)).write.mode("overwrite").parquet(f"{path}/read/poll={poll}")
        taken = self.messages().where(F.col("poll") == poll)
        taken.groupBy("partition").agg((F.max("offset") + 1).alias("next")).write.mode("overwrite").parquet(f"{path}/positions/poll={poll}")
        return taken

    def messages(self) -> DataFrame:
        """Everything read so far, with the poll that read it."""
        return self.topic._stored(f"{self.path}/read", "partition int, offset long, key string, value string, poll int")
