"""Readers for the tables a deployment stores as Parquet, one folder or file per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from streamtables import session


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base``."""
    session.prepare(spark)
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder for this run and read it back, so that later steps share one computation."""
    path = f"{session.job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with the schema of its stored files.

    The table is ``name.parquet`` and every ``name-<n>.parquet`` under ``base``, so files
    landed later join it.  The schema is declared up front (taken from
    the files present once), so the stream never infers types; files added later are
    picked up by later micro-batches.
    """
    session.prepare(spark)
    pattern = f"{base.rstrip('/')}/{{{name},{name}-*}}.parquet"
    schema = spark.read.option("basePath", base).parquet(pattern).schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if its folder is missing or has no files yet.

    Any other failure is raised: a table that can't be opened is not an empty table.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
