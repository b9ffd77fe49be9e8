"""File sinks.  Every writer targets a folder (one file per task), never a single local file."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.text import delimited_line
from streamtables.operators.quality import route_targets

ROUTE_COL = "_output"


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line per row, null fields left out; replaces the folder's content."""
    df.write.mode(mode).json(path)


def write_delimited(df: DataFrame, path: str, columns: list[str], sep: str = ",", mode: str = "overwrite") -> None:
    """Delimited lines without header: fields quoted only when they must be, nulls empty."""
    df.select(delimited_line([F.col(c) for c in columns], sep).alias("value")).write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """The text of ``column`` as lines, one per row."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_routed(df: DataFrame, path: str, routes: Mapping[str, Column], mode: str = "overwrite") -> None:
    """Write each row to every named table whose predicate it meets, in one pass and one job.

    Tables are the folders ``path/_output=<name>``; a row meeting several predicates
    is written to each of them.
    """
    routed = df.select("*", F.explode(route_targets(routes)).alias(ROUTE_COL))
    routed.write.mode(mode).partitionBy(ROUTE_COL).parquet(path)


def read_routed(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col(ROUTE_COL) == name).drop(ROUTE_COL)
