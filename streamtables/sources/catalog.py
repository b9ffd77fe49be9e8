"""Tables in a catalog database: save, scan by name, and list.

The session catalog is used as configured: with Hive support the database and its
tables persist in the metastore; without it they live for the session, with data
files under the database location either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database when it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def save_table(df: DataFrame, database: str, name: str) -> None:
    """Save ``df`` as ``database.name``, replacing an earlier version."""
    df.write.mode("overwrite").format("parquet").saveAsTable(f"`{database}`.`{name}`")


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A full scan of a catalog table by name."""
    return spark.table(f"`{database}`.`{name}`")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """``(database, tableName)`` of the database's tables, temporary views left out."""
    shown = spark.sql(f"SHOW TABLES IN `{database}`")
    return shown.where(~F.col("isTemporary")).select(
        F.lit(database).alias("database"), F.lower(F.col("tableName")).alias("tableName"))
