"""Numbering each device's readings in time order as a stream, and changing the job later.

The first version of the job numbers readings.  The second also keeps the running sum of the
numbers.  It starts from the rows that the first one published, so numbering continues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.ordered import running_aggregates
from streamtables.streaming import keyed_rows

SCHEMA = "reading_no long, device string, ts timestamp, running_index long, index_sum long"
ORDER = ["ts", "reading_no"]


def _numbered(rows: DataFrame, before: DataFrame) -> DataFrame:
    local = running_aggregates(rows, ["device"], ORDER, {"_n": ("count", F.lit(1))}, order_num=F.unix_micros("ts"))
    start = before.groupBy("device").agg((F.max("running_index") + 1).alias("_start"))
    index = F.coalesce(F.col("_start"), F.lit(0)) + F.col("_n") - 1
    return local.join(start, "device", "left").select("reading_no", "device", "ts", index.cast("long").alias("running_index"))


def _index_sum():
    return (F.col("running_index") * (F.col("running_index") + 1) / 2).cast("long").alias("index_sum")


def _summed(rows: DataFrame, before: DataFrame) -> DataFrame:
    return _numbered(rows, before).select("*", _index_sum())


def run_numbers(spark: SparkSession, readings: DataFrame, work: str) -> None:
    """First version: publish ``running_index`` for all available readings."""
    keyed_rows.run_keyed_rows(spark, readings, work, SCHEMA, "device", "reading_no", ORDER, _numbered, job=1)


def run_numbers_and_sums(spark: SparkSession, readings: DataFrame, work: str) -> None:
    """Second version: continue from the first one's rows and publish ``index_sum`` as well."""
    keyed_rows.run_keyed_rows(spark, readings, work, SCHEMA, "device", "reading_no", ORDER, _summed, job=2)


def has_sums(spark: SparkSession, work: str) -> bool:
    """Whether the second version has taken over."""
    return not keyed_rows.published_rows(spark, work, SCHEMA).where("job = 2").isEmpty()


def numbered_readings(spark: SparkSession, work: str) -> DataFrame:
    """Every reading with its number and the sum of numbers, which follows from the number
    where only the first version has published it."""
    rows = keyed_rows.latest_rows(keyed_rows.published_rows(spark, work, SCHEMA), "reading_no")
    return rows.select("reading_no", "device", "ts", "running_index", F.coalesce("index_sum", _index_sum()).alias("index_sum"))
