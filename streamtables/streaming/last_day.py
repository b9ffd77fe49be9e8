"""Revenue of sliding windows, kept up to date from a feed that lands as JSON-lines files.

Each micro-batch adds up its changes per slide (a pane).  It then publishes the windows that
these panes lie in, from the stored panes; late changes so correct all their windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.operators.windows import MINUTE_MS, hop_totals
from streamtables.sources.files import read_json_table
from streamtables.sources.tables import if_written
from streamtables.streaming.runner import run_available

_IMAGE = "struct<timestamps: long, priceSum: decimal(10,2)>"
_MESSAGE = f"msg_offset long, op string, source_pos long, before {_IMAGE}, after {_IMAGE}"
_PANES = "pane long, changes long, net decimal(30,2), batch long"
_WINDOWS = "window long, changes long, net decimal(30,2), batch long"


def run_sliding_revenue(spark: SparkSession, landing: str, work: str, slides: int = 1440, slide_ms: int = MINUTE_MS) -> None:
    """Add the changes of all files under ``landing`` that no earlier run has read.

    A window covers ``slides`` slides of ``slide_ms``.  Messages with the same offset count once,
    also across files and runs; changes without a time are left out.
    """
    session.prepare(spark)
    feed = read_json_table(spark, landing, T.StructType.fromDDL(_MESSAGE), streaming=True, corrupt_col=None)

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        new = batch.dropDuplicates(["msg_offset"])
        if batch_id:
            read = own.read.schema("msg_offset long, batch long").parquet(f"{work}/messages").where(F.col("batch") < batch_id)
            new = new.join(read.select("msg_offset"), "msg_offset", "left_anti")
        new.write.mode("overwrite").parquet(f"{work}/messages/batch={batch_id}")
        changes = cl.expand_envelope(own.read.schema(new.schema).parquet(f"{work}/messages/batch={batch_id}"), ("timestamps", "priceSum"))
        timed = changes.where("timestamps IS NOT NULL").select(F.floor(F.col("timestamps") / slide_ms).alias("pane"), (F.col("priceSum") * cl.weight()).alias("amount"))
        panes = timed.groupBy("pane").agg(F.count(F.lit(1)).alias("changes"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(30,2)").alias("net"))
        panes.write.mode("overwrite").parquet(f"{work}/panes/batch={batch_id}")
        stored = own.read.schema(_PANES).parquet(f"{work}/panes").where(F.col("batch") <= batch_id)
        first, last = stored.where(F.col("batch") == batch_id).agg(F.min("pane"), F.max("pane")).first()
        if first is None:
            return
        # Only panes that share a window with a new one.
        near = stored.where(F.col("pane").between(first - slides + 1, last + slides - 1)).groupBy("pane").agg(
            F.sum("changes").alias("changes"), F.sum("net").alias("net"), F.max((F.col("batch") == batch_id).cast("long")).alias("new"))
        windows = hop_totals(near, slides, "changes", ["net", "new"]).where("new > 0")
        windows.select("window", "changes", F.col("net").cast("decimal(30,2)").alias("net")).write.mode("overwrite").parquet(f"{work}/windows/batch={batch_id}")

    run_available(feed.writeStream.outputMode("append").foreachBatch(publish), f"{work}/checkpoint")


def sliding_revenue(spark: SparkSession, work: str, slides: int = 1440, slide_ms: int = MINUTE_MS) -> DataFrame:
    """Every window with a change, as last published: ``window_end``, ``net_spend`` and ``changes``."""
    stored = if_written(lambda: spark.read.schema(_WINDOWS).parquet(f"{work}/windows"))
    stored = spark.createDataFrame([], _WINDOWS) if stored is None else stored
    latest = stored.groupBy("window").agg(F.max_by(F.struct("net", "changes"), "batch").alias("last"))
    end = F.timestamp_millis((F.col("window") + slides) * slide_ms)
    return latest.select(end.alias("window_end"), F.col("last.net").alias("net_spend"), F.col("last.changes").alias("changes"))
