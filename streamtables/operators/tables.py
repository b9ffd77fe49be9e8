"""Declared tables: typed columns with comments, computed columns, a watermark, a view name,
and positional renaming of a view's columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def declare_table(
    df: DataFrame,
    name: str,
    schema: T.StructType,
    computed: Mapping[str, Column] | None = None,
    watermark: tuple[str, str] | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Cast ``df`` to ``schema`` (column comments kept as metadata), add computed
    columns, set an event-time watermark, and register the result as view ``name``.

    ``key`` is recorded in the schema metadata only: Spark's session catalog does
    not enforce primary keys.
    """
    cols = []
    for f in schema.fields:
        meta = dict(f.metadata or {})
        if key and f.name in key:
            meta["primary_key"] = True
        cols.append(F.col(f.name).cast(f.dataType).alias(f.name, metadata=meta))
    out = df.select(*cols)
    for col_name, expr in (computed or {}).items():
        out = out.withColumn(col_name, expr)
    if watermark is not None:
        out = out.withWatermark(*watermark)
    out.createOrReplaceTempView(name)
    return out


def rename_positional(df: DataFrame, names: Sequence[str], view: str | None = None) -> DataFrame:
    """Name the first ``len(names)`` columns by position; columns beyond the names are dropped."""
    if len(names) > len(df.columns):
        raise ValueError("more names than columns")
    out = df.select(*df.columns[: len(names)]).toDF(*names)
    if view:
        out.createOrReplaceTempView(view)
    return out
