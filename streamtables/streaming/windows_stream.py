"""Hourly statistics per device on a stream, published once the watermark passes an hour's end.

Every micro-batch adds partial statistics per device and hour to a table, also for hours
that are long closed, so readings count however late they land.  The watermark only decides
when an hour is published, and a late reading publishes its hour again, corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.sources.tables import if_written
from streamtables.streaming.runner import run_available

PARTIAL_SCHEMA = "device string, hour_start timestamp, readings long, min_value int, max_value int, total long, seen timestamp, batch long"


def _partials(spark: SparkSession, work: str) -> DataFrame:
    found = if_written(lambda: spark.read.schema(PARTIAL_SCHEMA).parquet(f"{work}/partials"))
    return spark.createDataFrame([], PARTIAL_SCHEMA) if found is None else found


def _merged(partials: DataFrame) -> DataFrame:
    return partials.groupBy("device", "hour_start").agg(
        F.sum("readings").alias("readings"), F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"), F.sum("total").alias("total"))


def run_hourly_stats(spark: SparkSession, readings: DataFrame, work: str, delay: str = "10 minutes") -> None:
    """Process all available readings (``value`` typed); a repeated ``reading_no`` counts once.

    Published hours go to ``work/hours/batch=<id>``; the latest version of an hour is valid.
    """
    session.prepare(spark)
    session.use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("device", F.date_trunc("hour", "ts").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
            F.sum(F.col("value").cast("long")).alias("total"), F.max("ts").alias("seen"))
        added.write.mode("overwrite").parquet(f"{work}/partials/batch={batch_id}")
        upto = _partials(spark, work).where(F.col("batch") <= batch_id)
        mark = lambda seen: F.max(seen) - F.expr(f"INTERVAL {delay}")
        marks = upto.agg(mark("seen").alias("now"), mark(F.when(F.col("batch") < batch_id, F.col("seen"))).alias("before"))
        end = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
        # Hours that close now, and closed ones that this batch corrects.
        due = upto.join(F.broadcast(marks)).where(
            (end <= F.col("now")) & ((F.col("batch") == batch_id) | F.col("before").isNull() | (end > F.col("before"))))
        hours = _merged(upto.join(due.select("device", "hour_start").distinct(), ["device", "hour_start"], "left_semi"))
        hours.write.mode("overwrite").parquet(f"{work}/hours/batch={batch_id}")

    unique = readings.dropDuplicates(["reading_no"])
    run_available(unique.writeStream.outputMode("append").foreachBatch(write), f"{work}/checkpoint")


def hourly_stats(spark: SparkSession, work: str) -> DataFrame:
    """Every hour with a reading, those closed by the end of the input included."""
    return _merged(_partials(spark, work))


def emitted_hours(spark: SparkSession, work: str) -> DataFrame:
    """The latest published version of every hour that the watermark has passed."""
    stats = F.struct("readings", "min_value", "max_value", "total")
    hours = spark.read.parquet(f"{work}/hours").groupBy("device", "hour_start").agg(F.max_by(stats, "batch").alias("stats"))
    return hours.select("device", "hour_start", "stats.*")
