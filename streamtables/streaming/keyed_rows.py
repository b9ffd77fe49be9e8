"""Rows of a keyed stream, each published with its key's state just after it.

The published rows are the state: a key's next rows continue from its last one, across
micro-batches, restarts and changed jobs.  If rows land late, the key's later rows are
published again from the first late one on, so the landing order does not matter.  No task
holds a key's history: ordered steps are cut into splits (see ``operators.ordered``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.sources.tables import if_written
from streamtables.streaming.runner import run_available

#: Which publication of a row is the latest: that of the last job, and there of the last micro-batch.
VERSION = "struct(job, batch)"


def latest_rows(published: DataFrame, row_id: str) -> DataFrame:
    """Every row as it was last published."""
    values = [c for c in published.columns if c not in (row_id, "job", "batch")]
    last = published.groupBy(row_id).agg(F.max_by(F.struct(*values), F.expr(VERSION)).alias("_last"))
    return last.select(row_id, "_last.*")


def published_rows(spark: SparkSession, work: str, schema: str) -> DataFrame:
    """All publications under ``work`` so far, replaced ones included."""
    full = f"{schema}, job int, batch long"
    found = if_written(lambda: spark.read.schema(full).parquet(f"{work}/rows"))
    return spark.createDataFrame([], full) if found is None else found


def run_keyed_rows(
    spark: SparkSession,
    events: DataFrame,
    work: str,
    schema: str,
    key: str,
    row_id: str,
    order: Sequence[str],
    advance: Callable[[DataFrame, DataFrame], DataFrame],
    job: int = 1,
) -> None:
    """Publish all available events with their state under ``work``.

    ``advance(rows, before)`` returns ``rows`` with their state in the columns of ``schema``;
    ``before`` holds the published rows of the same keys that precede them.  ``key`` and
    ``order`` are never null, and rows equal in ``row_id`` are copies.  A job with a higher
    number starts with its own checkpoint and continues from the rows of the earlier ones.
    """
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    columns = events.columns
    place: Column = F.struct(*order)

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        parts = f"job={job}/batch={batch_id}"

        def written(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{work}/{name}/{parts}")
            return own.read.schema(rows.schema).parquet(f"{work}/{name}/{parts}")

        new = written(batch, "landed")
        # A replayed micro-batch must not see what its first attempt published.
        earlier = published_rows(own, work, schema).where(f"{VERSION} < struct({job}, {batch_id}L)")
        if job > 1:
            new = new.join(earlier.where(F.col("job") < job).select(row_id), row_id, "left_anti").select(columns)
        first = new.groupBy(key).agg(F.min(place).alias("_first"))
        known = latest_rows(earlier.join(first, key), row_id)
        later = known.where(place > F.col("_first")).select(columns)
        before = known.where(place < F.col("_first")).drop("_first")
        # Ordered steps measure their input first, so it is written rather than computed for each.
        advance(written(new.unionByName(later), "due"), before).write.mode("overwrite").parquet(f"{work}/rows/{parts}")

    unique = events.dropDuplicates([row_id])
    run_available(unique.writeStream.outputMode("append").foreachBatch(publish), f"{work}/checkpoint-{job}")
