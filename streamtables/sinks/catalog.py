"""Inserting into a declared catalog table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def insert_into(df: DataFrame, table: str, target_names: Sequence[str] | None = None,
                overwrite: bool = False) -> None:
    """Insert ``df`` into ``table`` by position (the columns' order, not their names).

    With ``target_names``, the columns are first renamed to the table's names, which
    is what a positional ``INSERT INTO t SELECT ...`` does.
    """
    out = df.toDF(*target_names) if target_names else df
    out.write.insertInto(table, overwrite=overwrite)
