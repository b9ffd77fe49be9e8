"""Typed readers for JSON-lines and integer text files, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.functions.parsing import int32_reason, int32_value


def read_json_table(spark: SparkSession, path: str, schema: T.StructType, streaming: bool = False,
                    corrupt_col: str | None = "_corrupt") -> DataFrame:
    """JSON lines under ``path`` with a declared schema (never inferred).

    Lines that do not fit keep their text in ``corrupt_col`` so they can be routed aside.
    """
    session.prepare(spark)
    fields = list(schema.fields)
    if corrupt_col:
        fields.append(T.StructField(corrupt_col, T.StringType()))
    reader = (spark.readStream if streaming else spark.read).schema(T.StructType(fields))
    if corrupt_col:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_col)
    return reader.json(path)


def read_int_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files with one integer per line: ``(line, value, reason)``; ``reason`` is null
    for a valid 32-bit integer (blanks around it allowed)."""
    session.prepare(spark)
    lines = (spark.readStream if streaming else spark.read).text(path)
    return lines.select(F.col("value").alias("line"), int32_value(F.col("value")).alias("value"),
                        int32_reason(F.col("value")).alias("reason"))
