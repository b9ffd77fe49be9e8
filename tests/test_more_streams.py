"""Hourly stats, rankings and ingestion as streams, against the batch jobs."""

import datetime as dt

from pyspark.sql import functions as F
from streamtables.plans import demo_sql, streams
from streamtables.sources.tables import read_table
from streamtables.streaming import feeds
from tests.oracle import assert_same


def test_demo_ingest_runs_pick_up_new_files(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    lines = read_table(spark, base, "demo_lines")
    landing = tmp_path / "landing"
    work = str(tmp_path / "ingest")
    cuts = [(None, 500), (400, None)]
    for i, (lo, hi) in enumerate(cuts):
        part = lines
        if lo is not None:
            part = part.where(F.col("line_no") >= lo)
        if hi is not None:
            part = part.where(F.col("line_no") < hi)
        part.write.parquet(str(landing / f"demo_lines-{i}.parquet"))
        people = streams.ingest_demo_people(spark, str(landing), work, run=i)
    assert_same(people.drop("run"), base, demo_sql.DEMO_JSON_INGEST_SQL)
    assert people.where((F.col("line_no") >= 500) != (F.col("run") == 1)).isEmpty()
