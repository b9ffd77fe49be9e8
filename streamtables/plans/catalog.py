"""Jobs that register the shop's tables in a catalog database and read them through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.sources import catalog
from streamtables.sources.tables import read_table

DATABASE = "shop"
SHOP_TABLES = ("order_feed", "review_feed", "shop_users", "device_readings", "person_events")


def _database(spark: SparkSession, database: str) -> None:
    catalog.ensure_database(spark, database, session.job_dir(spark, f"catalog/{database}.db", fresh=False))


def catalog_user_scan(spark: SparkSession, base: str, database: str = DATABASE) -> DataFrame:
    """Save ``shop_users`` as ``shop.users`` and scan it back in full by catalog name."""
    _database(spark, database)
    catalog.save_table(read_table(spark, base, "shop_users"), database, "users")
    return catalog.read_catalog_table(spark, database, "users")


def catalog_table_list(spark: SparkSession, base: str, database: str = DATABASE,
                       tables: tuple[str, ...] = SHOP_TABLES) -> DataFrame:
    """Save each input table into the database under its own name, then list those tables."""
    _database(spark, database)
    for name in tables:
        catalog.save_table(read_table(spark, base, name), database, name)
    listed = catalog.list_tables(spark, database)
    return listed.where(F.col("tableName").isin(*[t.lower() for t in tables]))
