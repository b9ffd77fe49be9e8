"""Ingesting landed demo-line files: each run picks up only files it has not seen,
writes good rows to the table and bad lines (with line number and reason) to a
quarantine table, both per micro-batch and replay-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.plans.demo import parse_demo_lines
from streamtables.streaming.runner import run_available


def run_demo_ingest(spark: SparkSession, lines: DataFrame, work: str, run: int) -> None:
    """``lines`` is a stream of ``(line_no, line)``; good rows land in ``work/people`` with the
    number of this ``run``, rejects in ``work/rejects``.  A line number that comes again, in this
    run or a later one, counts once."""
    session.prepare(spark)
    session.use_rocksdb_state(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = f"{work}/lines/batch={batch_id}"
        batch.write.mode("overwrite").parquet(landed)
        good, bad = parse_demo_lines(batch.sparkSession.read.schema(batch.schema).parquet(landed))
        good.withColumn("run", F.lit(run)).write.mode("overwrite").parquet(f"{work}/people/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{work}/rejects/batch={batch_id}")

    unique = lines.dropDuplicates(["line_no"])
    run_available(unique.writeStream.foreachBatch(write), f"{work}/checkpoint")


def ingested_people(spark: SparkSession, work: str) -> DataFrame:
    """Good rows of every run, with the run that read them."""
    return spark.read.parquet(f"{work}/people").drop("batch")
