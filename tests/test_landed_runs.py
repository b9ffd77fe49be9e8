"""Jobs over several runs of landed files: sliding revenue, and a return to an earlier savepoint."""

import pytest
from pyspark.sql import functions as F

from streamtables.plans import streams, streams_sql
from streamtables.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sliding_revenue_of_json_files_in_any_order(spark, data_root, tmp_path, scale):
    base, landing = f"{data_root}/{scale}", str(tmp_path / "in")
    feed = read_table(spark, base, "order_feed")
    late = F.timestamp_millis("source_ts_ms") >= "2026-03-15"
    for part in (late, ~late | (F.col("msg_offset") % 20 == 0)):
        feed.where(part).write.mode("append").json(landing)
        found = streams.last_day_revenue(spark, landing, str(tmp_path / "w"))
    assert_same(found, base, streams_sql.LAST_DAY_REVENUE_SQL)


def test_totals_go_back_to_before_a_faulty_run(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    readings, ts = read_table(spark, base, "device_readings"), F.col("ts")
    runs = [ts < "2026-03-11", (ts >= "2026-03-11") & (ts < "2026-03-16"), ts >= "2026-03-16"]
    for run, part in enumerate(runs):
        readings.where(part).write.parquet(str(tmp_path / f"run-{run}" / "device_readings.parquet"))
    found = streams.totals_without_faulty_run(spark, [str(tmp_path / f"run-{run}") for run in range(3)], 1, str(tmp_path / "w"))
    assert_same(found, base, streams_sql.DEVICE_TOTALS_ROLLBACK_SQL)
