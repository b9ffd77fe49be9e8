"""A keyed database table as a changelog: a parallel snapshot read, then its later changes.

The snapshot is read over JDBC in ``partitions`` ranges of the numeric key, so no
single connection reads the whole table.  Its rows become ``+I`` changes at sequence
0, and changes from the table's change feed that come after the snapshot position are
appended, giving one signed changelog for the operators in ``operators.changelog``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.operators import changelog as cl


def read_snapshot(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                  partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The table's rows, read in ``partitions`` key ranges in parallel."""
    session.prepare(spark)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def read_table_changes(snapshot: DataFrame, changes: DataFrame | None, fields: Sequence[str],
                       snapshot_pos: int) -> DataFrame:
    """Snapshot rows as ``+I`` (``_seq`` 0) followed by feed changes past ``snapshot_pos``.

    ``changes`` is a change feed in envelope form (``op``, ``before``, ``after``,
    ``source_pos``, ``msg_offset``); its messages at or before the snapshot position are
    already reflected in the snapshot and are skipped.
    """
    base = snapshot.select(*fields, F.lit(cl.INSERT).alias("_op"), F.lit(0).cast("long").alias("_seq"))
    if changes is None:
        return base
    later = changes.where(F.col("source_pos") > F.lit(snapshot_pos))
    expanded = cl.expand_envelope(cl.drop_redeliveries(cl.narrow_feed(later, fields)), fields,
                                  seq=F.col("source_pos") * 2 + F.lit(2))
    return base.unionByName(expanded)
