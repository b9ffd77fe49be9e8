"""Bulk decoding of packed binary records (``packed_blobs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.functions import binary
from streamtables.sources.tables import read_table


def unpack_records(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Attach ``f1``, ``f2``, ``f3`` and ``reason``; fields are set only when ``reason`` is null."""
    p = F.col(payload_col)
    reason = binary.unpack_reason(p)
    f1, f2, f3 = binary.unpack_fields(p)
    ok = reason.isNull()
    return df.select("*", F.when(ok, f1).alias("f1"), F.when(ok, f2).alias("f2"), F.when(ok, f3).alias("f3"),
                     reason.alias("reason"))


def unpack_blobs(spark: SparkSession, base: str, rejects: str | None = None) -> DataFrame:
    """Decode every packed blob; undecodable ones are also written to a reject table."""
    out = unpack_records(read_table(spark, base, "packed_blobs"))
    out.where(F.col("reason").isNotNull()).select("blob_id", "payload", "reason").write.mode("append").parquet(
        rejects or session.job_dir(spark, "blob_rejects"))
    return out.select("blob_id", "f1", "f2", "f3", "reason")
