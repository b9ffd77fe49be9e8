"""The rows that keyed change feeds describe, as signed changes of each micro-batch.

The messages of all feeds are stored by micro-batch.  New messages, in whatever order they
land, change the rows that their keys stand for; each row that goes is kept with weight -1 and
each that comes with weight 1.  Summed up, the changes give the rows of all messages so far.
A micro-batch works on the keys of its own messages and looks up what was stored for them.
All that it writes goes to folders named by its id, so a replay replaces it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators.changelog import change_key, net_rows
from streamtables.streaming.runner import run_available

FOREVER = (1 << 63) - 1


def _rows(messages: DataFrame, start: Column, end: Column) -> DataFrame:
    return messages.where("op <> 'd'").select("image.*", start.cast("long").alias("_from"), end.cast("long").alias("_to"))


def current_row(messages: DataFrame) -> DataFrame:
    """The row of each key after its last message, whatever its commit time."""
    last = messages.groupBy("id").agg(F.max_by(F.struct("op", "image"), "pos").alias("last")).select("last.*")
    return _rows(last, F.lit(0), F.lit(FOREVER))


def row_versions(messages: DataFrame) -> DataFrame:
    """Each image with the commit times from which and before which it was its key's row.

    At any time, the row is that of the last position committed by then.
    """
    by_commit = Window.partitionBy("id").orderBy("ms", "pos")
    passed = F.max("pos").over(by_commit.rowsBetween(Window.unboundedPreceding, -1))
    leading = messages.withColumn("_passed", passed).where("_passed IS NULL OR pos > _passed")
    spans = leading.withColumn("_next", F.coalesce(F.lead("ms").over(by_commit), F.lit(FOREVER))).where("ms < _next")
    return _rows(spans, F.col("ms"), F.col("_next"))


def first_row(messages: DataFrame) -> DataFrame:
    """The row of each key as its first snapshot read or create left it, whatever came later."""
    written = messages.where("op IN ('c', 'r')").groupBy("id").agg(F.min_by(F.struct("op", "image", "ms"), "pos").alias("first")).select("first.*")
    return _rows(written, F.col("ms"), F.lit(FOREVER))


class Feed(NamedTuple):
    """A stream of change messages, the fields of its rows (``id`` among them) and which rows its messages stand for."""

    messages: DataFrame
    row: T.StructType
    derive: Callable[[DataFrame], DataFrame] = current_row


class SignedRows:
    """Messages and signed changes of the feeds under ``work``."""

    def __init__(self, feeds: Mapping[str, Feed], work: str) -> None:
        self.feeds = feeds
        self.work = work.rstrip("/")

    def stream(self) -> DataFrame:
        """The messages of all feeds, each image in a column named after its feed.

        Tombstones and messages without the image that they need are left out.
        """
        def shaped(name: str, feed: Feed) -> DataFrame:
            def image(side: str) -> Column:
                return F.struct(*(F.col(f"{side}.{f}") for f in feed.row.fieldNames()))

            committed = F.col("source_ts_ms") if "source_ts_ms" in feed.messages.columns else F.lit(0).cast("long")
            return feed.messages.where(F.col("op").isNotNull()).select(
                F.lit(name).alias("feed"), change_key().alias("id"), F.col("source_pos").alias("pos"), committed.alias("ms"), "op",
                F.when(F.col("op") == "d", image("before")).otherwise(image("after")).alias(name),
            ).where(F.col("id").isNotNull())

        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (shaped(*x) for x in self.feeds.items()))

    def messages(self, spark: SparkSession, name: str, upto: int) -> DataFrame:
        """The messages of a feed in all micro-batches up to a given one."""
        schema = T.StructType.fromDDL("id long, pos long, ms long, op string").add(name, self.feeds[name].row).add("batch", "long").add("feed", "string")
        stored = spark.read.schema(schema).parquet(f"{self.work}/messages").where((F.col("feed") == name) & (F.col("batch") <= upto))
        return stored.withColumnRenamed(name, "image").drop("feed")

    def changes(self, spark: SparkSession, name: str, upto: int) -> DataFrame:
        """The signed changes of a feed: the fields of its rows, ``_from``, ``_to``, ``_w`` and ``batch``."""
        schema = T.StructType([*self.feeds[name].row.fields, *T.StructType.fromDDL("_from long, _to long, _w int, batch long")])
        return spark.read.schema(schema).parquet(f"{self.work}/signed/{name}").where(F.col("batch") <= upto)

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Store the messages of a micro-batch."""
        batch.write.mode("overwrite").partitionBy("feed").parquet(f"{self.work}/messages/batch={batch_id}")

    def sign(self, spark: SparkSession, batch_id: int) -> None:
        """Store the changes that the messages of a micro-batch make."""
        for name, feed in self.feeds.items():
            messages = self.messages(spark, name, batch_id)
            if batch_id == 0:
                found = feed.derive(messages).withColumn("_w", F.lit(1))
            else:
                keys = messages.where(F.col("batch") == batch_id).select("id").distinct()
                now = feed.derive(messages.join(keys, "id", "left_semi")).withColumn("_w", F.lit(1))
                before = self.changes(spark, name, batch_id - 1).drop("batch").join(keys, "id", "left_semi").withColumn("_w", -F.col("_w"))
                found = net_rows(now.unionByName(before), [c for c in now.columns if c != "_w"], out="_w").withColumn("_w", F.col("_w").cast("int"))
            found.write.mode("overwrite").parquet(f"{self.work}/signed/{name}/batch={batch_id}")

    def joined(self, spark: SparkSession, left: str, right: str, batch_id: int, join: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """The changes that a micro-batch makes to an inner join of two feeds, which ``join`` makes of their changes."""
        (old, new), (others, new_others) = (
            (all_changes.where(F.col("batch") < batch_id).drop("batch"), all_changes.where(F.col("batch") == batch_id).drop("batch"))
            for all_changes in (self.changes(spark, name, batch_id) for name in (left, right))
        )
        made = join(new, new_others)
        return made if batch_id == 0 else made.union(join(new, others)).union(join(old, new_others))


def run_signed_rows(spark: SparkSession, rows: SignedRows, publish: Callable[[SparkSession, int], None]) -> None:
    """Store the signed changes of all available messages, and call ``publish`` after each micro-batch."""
    session.prepare(spark)

    def take(batch: DataFrame, batch_id: int) -> None:
        rows.land(batch, batch_id)
        rows.sign(batch.sparkSession, batch_id)
        publish(batch.sparkSession, batch_id)

    run_available(rows.stream().writeStream.outputMode("append").foreachBatch(take), f"{rows.work}/checkpoint")
