"""User logic over all rows of each event-time window, run on a stream when the window closes.

The rows come as signed changes and are stored by day.  A micro-batch reports the windows that
the watermark has just passed, and those closed earlier whose rows it changes; it reads only
their days.  When the input ends, the windows that are still open are reported too.  Each
report replaces the window's earlier ones, and a window without rows has none.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators.changelog import net_rows
from streamtables.operators.stateful import window_apply
from streamtables.operators.windows import window_start_ms
from streamtables.sources.tables import if_written
from streamtables.streaming.feed_rows import Feed, SignedRows, run_signed_rows

session.ship_with_tasks(__name__)

DAY_MS = 86_400_000
UserReport = Callable[[int, pd.DataFrame], dict]


class WindowReports:
    """Folders of the job under ``work``: changes by day, watermarks, closed windows and their reports."""

    def __init__(self, work: str, rows: T.StructType, time: str, size_ms: int, delay_ms: int, report: UserReport, schema: T.StructType) -> None:
        self.work = work
        self.rows = T.StructType([*rows.fields, *(T.StructField(n, T.LongType()) for n in ("_window_ms", "batch", "_day"))])
        self.time = time
        self.size_ms = size_ms
        self.delay_ms = delay_ms
        self.report = report
        self.schema = T.StructType([T.StructField("_window_ms", T.LongType()), *schema.fields])

    def _watermarks(self, spark: SparkSession, before: int | None = None) -> tuple[int | None, int | None]:
        """The latest micro-batch (before a given one) and the watermark after it."""
        stored = if_written(lambda: spark.read.schema("high long, batch long").parquet(f"{self.work}/seen"))
        if stored is None:
            return None, None
        last, high = stored.where(F.lit(True) if before is None else F.col("batch") < before).agg(F.max("batch"), F.max("high")).first()
        return last, None if high is None else high - self.delay_ms

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        start = window_start_ms(self.time, self.size_ms)
        changes = batch.where(F.col(self.time).isNotNull()).withColumn("_window_ms", start).withColumn("_day", F.floor(start / DAY_MS))
        changes.repartition("_day", "_window_ms").write.mode("overwrite").partitionBy("_day").parquet(f"{self.work}/rows/batch={batch_id}")
        landed = self._rows(spark, batch_id).where(F.col("batch") == batch_id)
        landed.agg(F.max(self.time).alias("high")).write.mode("overwrite").parquet(f"{self.work}/seen/batch={batch_id}")
        _, before = self._watermarks(spark, batch_id)
        _, now = self._watermarks(spark, batch_id + 1)
        if now is None:
            return
        closed = F.col("_window_ms") + self.size_ms <= now
        due = landed.where(closed).select("_day", "_window_ms")
        just_closed = closed if before is None else closed & (F.col("_window_ms") + self.size_ms > before) & (F.col("_day") >= (before - self.size_ms) // DAY_MS)
        due = due.union(self._rows(spark, batch_id).where(just_closed).select("_day", "_window_ms"))
        self._write(spark, due.distinct(), batch_id, 2 * batch_id)

    def close_all(self, spark: SparkSession) -> None:
        """Report the windows that are open at the end of the input."""
        last, watermark = self._watermarks(spark)
        if watermark is not None:
            still_open = (F.col("_window_ms") + self.size_ms > watermark) & (F.col("_day") >= (watermark - self.size_ms) // DAY_MS)
            self._write(spark, self._rows(spark, last).where(still_open).select("_day", "_window_ms").distinct(), last, 2 * last + 1)

    def _rows(self, spark: SparkSession, upto: int) -> DataFrame:
        return spark.read.schema(self.rows).parquet(f"{self.work}/rows").where(F.col("batch") <= upto)

    def _write(self, spark: SparkSession, due: DataFrame, upto: int, version: int) -> None:
        path = f"{self.work}/closed/version={version}"
        due.write.mode("overwrite").parquet(path)
        rows = self._rows(spark, upto).join(spark.read.schema(due.schema).parquet(path), ["_day", "_window_ms"], "left_semi")
        live = net_rows(rows, [c for c in rows.columns if c not in ("_w", "_day", "_window_ms", "batch")]).drop("net")
        report = self.report

        def tagged(start_ms: int, window: pd.DataFrame) -> dict:
            return {"_window_ms": start_ms, **report(start_ms, window)}

        found = window_apply(live, self.time, self.size_ms, tagged, self.schema)
        found.write.mode("overwrite").parquet(f"{self.work}/reports/version={version}")

    def table(self, spark: SparkSession) -> DataFrame:
        """The latest report of every window that has one."""
        columns = self.schema.fieldNames()[1:]
        closed = if_written(lambda: spark.read.schema("_window_ms long, version long").parquet(f"{self.work}/closed"))
        if closed is None:
            return spark.createDataFrame([], self.schema).select(columns)
        latest = closed.groupBy("_window_ms").agg(F.max("version").alias("version"))
        reports = spark.read.schema(T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])).parquet(f"{self.work}/reports")
        return reports.join(latest, ["_window_ms", "version"]).select(columns)


def run_window_reports(spark: SparkSession, feed: Feed, reports: WindowReports) -> None:
    """Report the windows of the rows that all available messages describe, then those still open."""
    rows = SignedRows({"rows": feed}, f"{reports.work}/feed")

    def publish(own: SparkSession, batch_id: int) -> None:
        changes = rows.changes(own, "rows", batch_id).where(F.col("batch") == batch_id)
        reports.publish(changes.drop("_from", "_to", "batch"), batch_id)

    run_signed_rows(spark, rows, publish)
    reports.close_all(spark)
