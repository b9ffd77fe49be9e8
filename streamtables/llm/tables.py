"""Shared steps of the corpus operators: stored intermediate tables, result columns, numbering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables import session

#: The words of a text are what stands between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, name: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, with the writer's ``options``, and read it back.

    The table cuts the lineage, survives lost executors, and has a known size, so Spark
    broadcasts it in a later join only if it is small.
    """
    path = f"{session.job_dir(df.sparkSession, name)}/table"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_results(df: DataFrame, row: str, **results: Column) -> DataFrame:
    """The columns kept in struct ``row``, then the results, which replace columns of the same name."""
    taken = {name.lower() for name in results}
    kept = [F.col(row).getField(f.name).alias(f.name) for f in df.schema[row].dataType.fields if f.name.lower() not in taken]
    return df.select(*kept, *(value.alias(name) for name, value in results.items()))


def packed(df: DataFrame, **working: Column) -> DataFrame:
    """Every column of ``df`` in one struct ``row`` beside working columns, whose names then can't clash."""
    return df.select(F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("row"), *(value.alias(name) for name, value in working.items()))


def bucket_counts(df: DataFrame, group: Sequence[str], bucket: str, *more: Column) -> DataFrame:
    """Rows of every bucket of every group; ``more`` adds other aggregates."""
    return df.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("bucket_rows"), *more)


def number_rows(df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[Column], counts: DataFrame, name: str) -> DataFrame:
    """Number each group's rows from 0 without gaps, by ``bucket`` and then ``order``.

    ``counts`` is the stored result of ``bucket_counts``.  Only one bucket is sorted at a
    time, so a group of any size is spread over as many tasks as it has buckets.
    """
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *(F.col(g).alias(f"_{g}") for g in group), F.col(bucket).alias("_bucket"),
        F.coalesce(F.sum("bucket_rows").over(before), F.lit(0)).alias("_start"),
    )
    place = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    same = F.col(bucket) == F.col("_bucket")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    numbered = df.withColumn("_place", place).join(starts, same)
    return numbered.withColumn(name, F.col("_start") + F.col("_place")).drop("_place", "_start", "_bucket", *(f"_{g}" for g in group))


def buckets_for(spark: SparkSession) -> int:
    """Into how many buckets a hot group is spread: as many as a shuffle has partitions."""
    return max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
