"""Live revenue: signed order spend in one-minute windows of commit or creation time, closed
by a watermark, with a running total that is never reset.

Every micro-batch adds its net amount per window to a table, whether the window is new,
open or long closed, so no change is lost however late its file lands.  The watermark
(greatest time seen minus the delay) only decides when a window is published.  If a
late change corrects a published window, that window and all later ones, whose totals it
changes, are published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.operators.ordered import running_aggregates
from streamtables.operators.windows import minute_label
from streamtables.sinks.topics import document_id
from streamtables.sources.tables import if_written
from streamtables.streaming.runner import run_available

NET_TYPE = T.DecimalType(30, 2)
#: Splits of the per-window running total: a day of one-minute windows.
DAY_MS = 86_400_000
#: Net amount that one micro-batch adds to a window, and the greatest time of the batch.
NET_SCHEMA = "window_end_ms long, net decimal(30,2), seen_ms long, batch long"
WINDOW_MS = 60_000


def _nets(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """Net amounts of all micro-batches, or of those up to ``upto``."""
    nets = if_written(lambda: spark.read.schema(NET_SCHEMA).parquet(f"{target}/nets"))
    if nets is None:
        return spark.createDataFrame([], NET_SCHEMA)
    return nets if upto is None else nets.where(F.col("batch") <= upto)


def _totals(nets: DataFrame) -> DataFrame:
    """Every window with its net amount and the running total up to it."""
    windows = nets.groupBy("window_end_ms").agg(F.sum("net").cast(NET_TYPE).alias("net"))
    total = running_aggregates(windows, [], ["window_end_ms"], {"_run": ("sum", "net")}, split_width=DAY_MS)
    return total.select("window_end_ms", minute_label("window_end_ms").alias("timeline"), "net", F.col("_run").cast(NET_TYPE).alias("t_money"))


def _index(rows: DataFrame, path: str) -> None:
    rows.select(document_id(["timeline"]).alias("doc_id"), "timeline", "t_money").write.mode("overwrite").parquet(path)


def _sink(target: str, index: str | None, delay_ms: int, time: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = cl.expand_envelope(batch, ("priceSum", "timestamps"), keep=("source_ts_ms",)).withColumn("_w", cl.weight())
        changes = changes.where(F.col(time).isNotNull())
        end = (F.floor(F.col(time) / WINDOW_MS) + 1) * WINDOW_MS
        added = changes.groupBy(end.cast("long").alias("window_end_ms")).agg(
            F.sum(F.col("priceSum") * F.col("_w")).cast(NET_TYPE).alias("net"), F.max(time).alias("seen_ms"))
        added.write.mode("overwrite").parquet(f"{target}/nets/batch={batch_id}")
        nets = _nets(spark, target, batch_id)
        marks = nets.agg(F.max("seen_ms"), F.max(F.when(F.col("batch") < batch_id, F.col("seen_ms")))).first()
        if marks[0] is None:
            return
        closed, before = marks[0] - delay_ms, (marks[1] - delay_ms if marks[1] is not None else -1)
        # The first window that closes now or has closed before and is corrected.
        first = nets.where((F.col("window_end_ms") <= closed) & ((F.col("window_end_ms") > before) | (F.col("batch") == batch_id))).agg(F.min("window_end_ms")).first()[0]
        if first is None:
            return
        out = _totals(nets).where(F.col("window_end_ms").between(first, closed))
        out.write.mode("overwrite").parquet(f"{target}/published/batch={batch_id}")
        if index:
            _index(spark.read.parquet(f"{target}/published/batch={batch_id}"), f"{index}/closed/batch={batch_id}")
    return write


def run_live_revenue(spark: SparkSession, feed: DataFrame, checkpoint: str, target: str,
                     index: str | None = None, delay_ms: int = 1_000, time: str = "source_ts_ms") -> None:
    """Process all available feed input, publishing each window once the watermark passes its end.

    Redelivered messages count once, in whichever run they arrive; the state keeps the offset
    of every message for that.  ``time`` is ``source_ts_ms`` (commit) or ``timestamps`` (creation;
    changes without one fall in no window).  With ``index``, published windows are also indexed as
    search documents whose id is derived from the timeline, so a later version replaces an earlier
    one.  The end of the input closes the remaining windows: they are indexed as well.
    """
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    unique = feed.dropDuplicates(["msg_offset"])
    run_available(unique.writeStream.outputMode("append").foreachBatch(_sink(target, index, delay_ms, time)), checkpoint)
    if index:
        nets = _nets(spark, target)
        seen = nets.agg(F.max("seen_ms")).first()[0]
        if seen is not None:
            _index(_totals(nets).where(F.col("window_end_ms") > seen - delay_ms), f"{index}/open")


def live_revenue_table(spark: SparkSession, target: str) -> DataFrame:
    """``(timeline, t_money)`` for every window, those closed by the end of input included."""
    return _totals(_nets(spark, target)).select("timeline", "t_money")


def indexed_documents(spark: SparkSession, index: str) -> DataFrame:
    """The search documents as they stand: the latest version of each."""
    def read(part: str, version) -> DataFrame | None:
        docs = if_written(lambda: spark.read.parquet(f"{index}/{part}"))
        return docs and docs.select("doc_id", "timeline", "t_money", version.cast("long").alias("version"))

    still_open, closed = read("open", F.lit(-1)), read("closed", F.col("batch"))
    if still_open is None:
        return spark.createDataFrame([], "doc_id string, timeline string, t_money decimal(30,2)")
    docs = still_open if closed is None else still_open.unionByName(closed)
    last = docs.groupBy("doc_id").agg(F.max_by(F.struct("timeline", "t_money"), "version").alias("last"))
    return last.select("doc_id", "last.*")
