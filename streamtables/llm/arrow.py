"""Run the package's functions over the Arrow batches of a table."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

Batches = Iterator[pa.RecordBatch]


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors, once for each application, as ``--py-files`` does."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    archive = f"{package.name}-{context.applicationId}.zip"
    if any(name.endswith(archive) for name in context._python_includes):
        return
    path = os.path.join(os.path.realpath(tempfile.mkdtemp()), archive)
    with zipfile.ZipFile(path, "w") as packed:
        for source in sorted(package.rglob("*.py")):
            packed.write(source, source.relative_to(package.parent))
    context.addPyFile(path)


def map_batches(df: DataFrame, run: Callable[[Batches], Batches], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, schema: str, compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each batch, in the order of ``schema``.

    They replace columns of the same name, which ``compute`` still gets to read.
    """
    added = _parse_datatype_string(schema)
    taken = {f.name.lower() for f in added}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    result = StructType([df.schema[i] for i in kept] + list(added))
    names = result.fieldNames()

    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *compute(batch)], names=names)

    return map_batches(df, run, result)
