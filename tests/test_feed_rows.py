"""Rows of keyed change feeds over several micro-batches; all messages are made up for the tests."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from streamtables.operators import changelog as cl
from streamtables.plans import streams
from streamtables.streaming import feed_rows, last_day

JOBS = [
    streams.order_review_detail_stream_changes,
    streams.minute_sales_report_stream,
    streams.review_order_lines_stream,
    streams.order_review_detail_stream,
]
MESSAGES = [("c", 1, 10, "a"), ("u", 2, 20, "b"), ("u", 3, 20, "c"), ("d", 5, 40, "c"), ("u", 4, 50, "late")]


@pytest.mark.parametrize("derive, expected", [
    (feed_rows.current_row, []),
    (feed_rows.row_versions, [("a", 10, 20), ("c", 20, 40)]),
    (feed_rows.first_row, [("a", 10, feed_rows.FOREVER)]),
])
@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 3, 1, 2, 0), (3, 0, 4, 1, 2)])
def test_rows_do_not_depend_on_the_landing_order(spark, tmp_path, derive, expected, order):
    row = T.StructType.fromDDL("id long, name string")
    rows = feed_rows.SignedRows({"names": feed_rows.Feed(None, row, derive)}, str(tmp_path))
    schema = "feed string, id long, pos long, ms long, op string, names struct<id: long, name: string>"
    for batch_id, landed in enumerate((order[:2], order[2:] + order[:1])):
        batch = [("names", 7, MESSAGES[k][1], MESSAGES[k][2], MESSAGES[k][0], (7, MESSAGES[k][3])) for k in landed]
        rows.land(spark.createDataFrame(batch, schema), batch_id)
        rows.sign(spark, batch_id)
    found = cl.net_rows(rows.changes(spark, "names", 1), ["name", "_from", "_to"]).collect()
    assert sorted((r["name"], r["_from"], r["_to"]) for r in found) == expected
    assert all(r["net"] == 1 for r in found)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_keeps_no_state_for_each_key(spark, data_root, tmp_path, job):
    """Work per key outside Spark's own operators made these jobs slow on large feeds."""
    assert job(spark, f"{data_root}/sf0.001", work=str(tmp_path)).count() > 0
    checkpoints = [folder for folder, _, _ in os.walk(tmp_path) if folder.endswith("/checkpoint")]
    assert checkpoints and not any(os.path.exists(f"{c}/state") for c in checkpoints)


def test_messages_read_again_count_once_without_a_state_store(spark, tmp_path):
    image = T.StructType.fromDDL("timestamps long, priceSum decimal(10,2)")
    schema = T.StructType.fromDDL("msg_offset long, op string, source_pos long").add("before", image).add("after", image)
    for landed in ([1, 2, 2], [2, 3]):
        rows = [(k, "c", k, None, (60_000 * k, Decimal(k))) for k in landed]
        spark.createDataFrame(rows, schema).write.mode("append").json(f"{tmp_path}/in")
        last_day.run_sliding_revenue(spark, f"{tmp_path}/in", f"{tmp_path}/work", slides=1)
    found = last_day.sliding_revenue(spark, f"{tmp_path}/work", slides=1).select("net_spend", "changes").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1)]
    assert not os.path.exists(f"{tmp_path}/work/checkpoint/state")
