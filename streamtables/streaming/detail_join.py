"""The order/review detail join over two change feeds that are read as streams.

Each micro-batch becomes signed changes of the current rows of both feeds (``feed_rows``).
They are joined with each other and with the earlier changes of the other feed, and the weights
are multiplied: summed up, that is the join of the current rows, in whatever order messages land.

The changes of a micro-batch are netted per distinct row and published as changelog-json
messages keyed by order id (retractions ``-D`` first, then ``+I``, each repeated by its
multiplicity), and inserted by position into the declared detail table.  All that a micro-batch
writes goes to folders named by its id, so a replay replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.operators import changelog as cl
from streamtables.operators.joins import DETAIL_FIELDS, changelog_join
from streamtables.sources.tables import if_written
from streamtables.streaming.feed_rows import Feed, SignedRows, run_signed_rows

DETAIL_TYPES = {f.name: f.dataType for f in cl.ORDER_SCHEMA.fields}
DETAIL_TYPES.update({f.name: f.dataType for f in cl.REVIEW_SCHEMA.fields})
DETAIL_TYPES["evaluate"] = T.StringType()
DETAIL_SCHEMA = T.StructType([T.StructField(f, DETAIL_TYPES[f]) for f in DETAIL_FIELDS])


class DetailPublisher:
    """Writes the netted changes of each micro-batch to the topic and the detail table."""

    def __init__(self, work: str, table: str | None = None) -> None:
        self.work = work.rstrip("/")
        self.table = table
        self.topic = f"{self.work}/detail_topic"

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = _numbered(self._staged(batch, batch_id), self._published_before(spark, batch_id))
        messages = cl.encode_changelog(changes, DETAIL_FIELDS)
        messages.repartition("key").sortWithinPartitions("_seq").write.mode("overwrite").json(f"{self.topic}/batch={batch_id}")
        if self.table:
            rows = changes.select(*DETAIL_FIELDS, "_op", "_seq", F.lit(batch_id).cast("long").alias("batch"))
            rows.write.option("partitionOverwriteMode", "dynamic").insertInto(self.table, overwrite=True)

    def _staged(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's netted changes in order, as written once, with each task's number and row number."""
        net = cl.net_rows(batch, list(DETAIL_FIELDS), out="_net")
        kind = F.when(F.col("_net") < 0, cl.DELETE).otherwise(cl.INSERT)
        rows = net.select(*DETAIL_FIELDS, kind.alias("_op"), F.explode(F.array_repeat(F.lit(0), F.abs("_net").cast("int"))).alias("_copy"))
        place = F.monotonically_increasing_id()
        dealt = rows.drop("_copy").repartitionByRange(F.col("_op") == cl.INSERT, "id", "orderInformationId").select(
            "*", F.shiftright(place, 33).alias("_task"), place.bitwiseAND((1 << 33) - 1).alias("_row"),
        )
        path = f"{self.work}/changes/batch={batch_id}"
        dealt.write.mode("overwrite").parquet(path)
        return batch.sparkSession.read.schema(dealt.schema).parquet(path)

    def _published_before(self, spark: SparkSession, batch_id: int) -> int:
        """How many changes the earlier micro-batches published."""
        stored = if_written(lambda: spark.read.schema("_op string, batch long").parquet(f"{self.work}/changes"))
        return 0 if stored is None else stored.where(F.col("batch") < batch_id).count()


def _numbered(changes: DataFrame, first: int) -> DataFrame:
    """Number changes without gaps from ``first`` on, in the order in which their tasks wrote them."""
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote changes.
    starts = changes.groupBy("_task").agg(F.count(F.lit(1)).alias("n")).select("_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    return changes.join(starts, "_task").select(*DETAIL_FIELDS, "_op", (F.col("_start") + F.col("_row") + first).alias("_seq"))


def declare_detail_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare the detail changelog table (columns by position, partitioned by batch)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DETAIL_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, `_op` string, `_seq` bigint, `batch` bigint) "
              f"USING parquet PARTITIONED BY (batch) LOCATION '{location}'")


def run_detail_join(spark: SparkSession, orders: DataFrame, reviews: DataFrame, work: str, table: str | None = None) -> DetailPublisher:
    """Process all available messages of both feeds."""
    publisher = DetailPublisher(work, table)
    rows = SignedRows({"orders": Feed(orders, cl.ORDER_SCHEMA), "reviews": Feed(reviews, cl.REVIEW_SCHEMA)}, work)

    def publish(own: SparkSession, batch_id: int) -> None:
        publisher.publish(rows.joined(own, "orders", "reviews", batch_id, changelog_join), batch_id)

    run_signed_rows(spark, rows, publish)
    return publisher


def published_detail(spark: SparkSession, topic: str) -> DataFrame:
    """The published detail changelog read back and netted: distinct rows with ``copies``."""
    msgs = if_written(lambda: spark.read.schema("_seq long, key string, value string").json(topic))
    if msgs is None:
        return spark.createDataFrame([], T.StructType(DETAIL_SCHEMA.fields + [T.StructField("copies", T.LongType())]))
    changes, _ = cl.decode_changelog(msgs, "value", "_seq", DETAIL_SCHEMA)
    return cl.net_rows(changes.withColumn("_w", cl.weight()), list(DETAIL_FIELDS), out="copies")
