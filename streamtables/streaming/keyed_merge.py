"""Merging micro-batches of a keyed change feed into a table, exactly once.

The table is Parquet, hash-partitioned into ``buckets`` folders by key.  Each row is
a key's latest image with its log position ``_pos`` and a ``_deleted`` flag; a
deleted key keeps this small tombstone, so a replayed older message can never bring
it back, and the table's current rows are those not deleted.

A micro-batch is merged by (1) taking each key's latest message in the batch,
(2) combining it with the stored rows of the buckets it touches (latest position
wins), (3) writing the merged buckets to a staging folder for the batch, and
(4) overwriting exactly those buckets from the staging copy.  Steps 3-4 make a
replayed batch harmless: the merge is idempotent, and the staging copy means the
table is never read and overwritten by the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.operators import changelog as cl
from streamtables.sources.tables import if_written

BUCKET = "_bucket"


def latest_messages(batch: DataFrame, fields: Sequence[str], key_field: str = "id") -> DataFrame:
    """Per key, its latest message of the batch: ``(_key, _pos, _deleted, fields...)``.

    Tombstones (null op) are ignored; redelivered copies collapse in ``max_by``.
    """
    msgs = batch.where(F.col("op").isNotNull()).select(
        cl.change_key(field=key_field).alias("_key"), "op", "after", F.col("source_pos").alias("_pos"))
    last = msgs.groupBy("_key").agg(F.max_by(F.struct("op", "after"), "_pos").alias("_m"), F.max("_pos").alias("_pos"))
    return last.select("_key", "_pos", (F.col("_m.op") == "d").alias("_deleted"),
                       *[F.when(F.col("_m.op") != "d", F.col(f"_m.after.{f}")).alias(f) for f in fields])


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def table_schema(row_schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("_key", T.LongType()), T.StructField("_pos", T.LongType()),
                         T.StructField("_deleted", T.BooleanType())] + row_schema.fields
                        + [T.StructField(BUCKET, T.IntegerType())])


def read_state(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """All stored rows (tombstones included) of a merged table; empty before the first merge."""
    stored = if_written(lambda: spark.read.schema(table_schema(row_schema)).parquet(path))
    return spark.createDataFrame([], table_schema(row_schema)) if stored is None else stored


def current_rows(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """The table's current rows: stored images of keys that are not deleted."""
    return read_state(spark, path, row_schema).where(~F.col("_deleted")).select(*row_schema.fieldNames())


def merged_buckets(state: DataFrame, latest: DataFrame, buckets: int) -> DataFrame:
    """The stored rows of the touched buckets combined with the batch's latest rows."""
    incoming = latest.withColumn(BUCKET, bucket_of("_key", buckets))
    touched = incoming.select(BUCKET).distinct()
    # A bucket number is bounded by ``buckets``, so this side is small.
    stored = state.join(F.broadcast(touched), BUCKET, "left_semi")
    both = stored.unionByName(incoming)
    cols = [c for c in both.columns if c not in ("_key", BUCKET)]
    winner = both.groupBy(BUCKET, "_key").agg(F.max_by(F.struct(*cols), "_pos").alias("_w"))
    return winner.select("_key", "_w.*", BUCKET)


def apply_staged(staged: DataFrame, path: str) -> None:
    """Overwrite exactly the buckets present in ``staged`` (read from its own copy)."""
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
