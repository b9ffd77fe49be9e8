"""User reports per closed window of a stream, corrected by late messages."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.plans import streams, streams_sql
from streamtables.sources.tables import read_table
from streamtables.streaming import window_reports
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_of_feeds_that_land_late(spark, data_root, tmp_path, scale):
    base, landing, work = f"{data_root}/{scale}", tmp_path / "in", str(tmp_path / "w")
    feed = read_table(spark, base, "order_feed")
    late = F.timestamp_millis("source_ts_ms") >= "2026-03-15"
    for run, part in enumerate((late, ~late | (F.col("msg_offset") % 20 == 0))):
        feed.where(part).write.parquet(str(landing / f"order_feed-{run}.parquet"))
        found = streams.minute_sales_report_stream(spark, str(landing), work=work)
    assert_same(found, base, streams_sql.MINUTE_SALES_REPORT_SQL)
    # A run without new messages changes nothing.
    assert_same(streams.minute_sales_report_stream(spark, str(landing), work=work), base, streams_sql.MINUTE_SALES_REPORT_SQL)


def test_windows_are_reported_once_they_close(spark, tmp_path):
    """Windows of 10 ms, a delay of 5 ms: which versions report which windows."""
    rows = "id long, t long, _w int"
    reports = window_reports.WindowReports(
        str(tmp_path), T.StructType.fromDDL(rows), "t", 10, 5, lambda start, window: {"start": start, "ids": sorted(window["id"].tolist())},
        T.StructType.fromDDL("start long, ids array<long>"))

    def closed():
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/closed").select("version", "_window_ms").collect()))

    reports.publish(spark.createDataFrame([(1, 3, 1), (2, 12, 1), (3, None, 1)], rows), 0)
    assert closed() == []
    reports.publish(spark.createDataFrame([(4, 27, 1)], rows), 1)
    assert closed() == [(2, 0), (2, 10)]
    # Row 1 goes, which leaves its window empty; row 5 joins a closed window, row 6 an open one.
    reports.publish(spark.createDataFrame([(1, 3, -1), (5, 11, 1), (6, 21, 1)], rows), 2)
    assert closed() == [(2, 0), (2, 10), (4, 0), (4, 10)]
    assert [tuple(r) for r in reports.table(spark).collect()] == [(10, [2, 5])]
    reports.close_all(spark)
    assert sorted(map(tuple, reports.table(spark).collect())) == [(10, [2, 5]), (20, [4, 6])]
