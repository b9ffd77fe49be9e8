"""Every change of the joined order-review rows, in commit order, from the two change feeds.

A row image is live from its commit until the next change of its id.  An order and a review
with equal ``orderInformationId`` give a joined row while both are live: it is inserted when
that time starts and deleted when it ends, and the two cancel out if the next row is equal.

Every micro-batch publishes the changes from its first commit time on.  If messages land late,
that replaces what was published for later times, so the landing order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.operators.joins import DETAIL_FIELDS, detail_periods
from streamtables.operators.ordered import running_aggregates
from streamtables.sources.tables import if_written
from streamtables.streaming.detail_join import DETAIL_SCHEMA
from streamtables.streaming.runner import run_available
from streamtables.streaming.feed_rows import FOREVER, Feed, SignedRows, row_versions

COLUMNS = ["_seq", "commit_ms", "_op", "key", "id", "review_id", *DETAIL_FIELDS[1:]]
SCHEMA = "_seq long, commit_ms long, _op string, key string, review_id long, batch long, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in DETAIL_SCHEMA.fields)
#: Rows of one commit time are spread over this many places, so a large snapshot can be split.
PLACES = 1024


def _changes(orders: DataFrame, reviews: DataFrame, since: int, published: int) -> DataFrame:
    """All changes from the commit time ``since`` on, numbered from ``published``."""
    # Row images that ended before have no part in them.
    rows = detail_periods(*(row_versions(messages).where(F.col("_to") >= since) for messages in (orders, reviews)))
    ends = F.array(F.struct(F.col("_from").alias("commit_ms"), F.lit(1).alias("_w")), F.struct(F.col("_to").alias("commit_ms"), F.lit(-1).alias("_w")))
    steps = rows.select("review_id", *DETAIL_FIELDS, F.inline(ends)).where(F.col("commit_ms").between(since, FOREVER - 1))
    found = cl.net_rows(steps, ["commit_ms", "review_id", *DETAIL_FIELDS])
    inserts = (F.col("net") > 0).cast("int")
    place = inserts * PLACES + F.pmod(F.xxhash64("id", "review_id"), F.lit(PLACES))
    found = found.withColumn("_place", F.col("commit_ms") + place / (2 * PLACES))
    numbered = running_aggregates(found, [], ["_place", "id", "review_id"], {"_n": ("count", F.lit(1))})
    return numbered.select(
        (F.col("_n") + published - 1).alias("_seq"), "commit_ms", F.when(F.col("net") > 0, cl.INSERT).otherwise(cl.DELETE).alias("_op"),
        F.to_json(F.struct("id")).alias("key"), "id", "review_id", *DETAIL_FIELDS[1:])


def published_changes(spark: SparkSession, work: str, before: int | None = None) -> DataFrame:
    """The changes as they stand after all micro-batches, or after those ``before`` a given one."""
    starts = if_written(lambda: spark.read.schema("since long, batch long").parquet(f"{work}/starts"))
    if starts is None:
        return spark.createDataFrame([], SCHEMA).select(COLUMNS)
    upto = F.lit(True) if before is None else F.col("batch") < before
    # One row per micro-batch: from when on later ones have replaced its changes.
    later = Window.orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    replaced = starts.where(upto).select("batch", F.min("since").over(later).alias("_until"))
    changes = spark.read.schema(SCHEMA).parquet(f"{work}/topic").where(upto).join(replaced, "batch")
    return changes.where(F.col("_until").isNull() | (F.col("commit_ms") < F.col("_until"))).select(COLUMNS)


def run_detail_changes(spark: SparkSession, orders: DataFrame, reviews: DataFrame, work: str) -> None:
    """Publish the changes that all available messages of both feeds make to the joined rows."""
    rows = SignedRows({"orders": Feed(orders, cl.ORDER_SCHEMA), "reviews": Feed(reviews, cl.REVIEW_SCHEMA)}, work)

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        rows.land(batch, batch_id)
        landed = [rows.messages(own, name, batch_id) for name in rows.feeds]
        times = landed[0].select("ms", "batch").union(landed[1].select("ms", "batch"))
        since = times.where(F.col("batch") == batch_id).agg(F.min("ms")).first()[0]
        if since is None:
            return
        last = published_changes(own, work, batch_id).where(F.col("commit_ms") < since).agg(F.max("_seq")).first()[0]
        _changes(*landed, since, 0 if last is None else last + 1).write.mode("overwrite").parquet(f"{work}/topic/batch={batch_id}")
        own.range(1).select(F.lit(since).alias("since")).write.mode("overwrite").parquet(f"{work}/starts/batch={batch_id}")

    session.prepare(spark)
    run_available(rows.stream().writeStream.foreachBatch(publish), f"{work}/checkpoint")
