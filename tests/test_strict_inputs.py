"""Inputs that look right at first: text after a value, line breaks in fields, late files, unreadable tables."""

import pytest
from pyspark.sql import functions as F

from streamtables.functions.parsing import int32_reason, whole_json
from streamtables.functions.text import to_millis_precision
from streamtables.plans import demo, shop_sql, streams, streams_sql
from streamtables.sources.tables import if_written, read_table, read_table_stream
from streamtables.streaming import keyed_merge, revenue
from tests.oracle import assert_same


def test_integers_end_with_their_last_digit(spark):
    cases = {"12": None, " -7\t": None, "12\n": "not_integer", "12 ": "not_integer", "\n12": "not_integer", "": "empty", "99999999999": "out_of_range"}
    rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", int32_reason(F.col("raw")).alias("reason")).collect()
    assert {r["raw"]: r["reason"] for r in rows} == cases


def test_json_is_one_value_and_nothing_else(spark):
    good = ['{"a": 1}', ' {"a": "} {"} ', "[1, 2]", '"text"', "{}"]
    bad = ['{"a": 1} xyz', '{"a": 1}{"b": 2}', '{"a": 1}, "b": 2', "{}, {}", "{}] [", "{}} {", '{"a": 1', "", "  "]
    rows = spark.createDataFrame([(x,) for x in good + bad], "text string").select("text", whole_json(F.col("text")).isNotNull().alias("ok")).collect()
    assert [r["text"] for r in rows if r["ok"]] == good


def test_delimited_exports_return_whole_lines(spark, tmp_path):
    # A made-up person whose name holds a line break.
    line = '{"id":"7","name":"An\\nna","age":3,"gender":"F","address":"x","createTime":1700000000000}'
    spark.createDataFrame([(1, line), (2, line + " tail")], "line_no long, line string").write.parquet(str(tmp_path / "demo_lines.parquet"))
    got = [r["line"] for r in demo.demo_export_csv(spark, str(tmp_path), str(tmp_path / "out")).collect()]
    assert got == ['7,"An\nna",F,x,1700000000000']


@pytest.mark.parametrize("job", ["commit time", "creation time"])
def test_late_files_correct_the_live_revenue(spark, data_root, tmp_path, job):
    base, landing, work = f"{data_root}/sf0.001", tmp_path / "landing", str(tmp_path / "work")

    def run():
        if job == "creation time":
            return streams.index_minute_revenue(spark, str(landing), work).drop("doc_id")
        return streams.minute_revenue_live(spark, str(landing), work=work)

    feed = read_table(spark, base, "order_feed")
    middle = feed.approxQuantile("source_ts_ms", [0.5], 0.01)[0]
    feed.where(F.col("source_ts_ms") > middle).write.parquet(str(landing / "order_feed-0.parquet"))
    run()
    # The earlier half lands second, with some messages of the first run once more.
    late = feed.where((F.col("source_ts_ms") <= middle) | (F.col("msg_offset") % 50 == 0))
    late.write.parquet(str(landing / "order_feed-1.parquet"))
    got = run()
    assert_same(got, base, shop_sql.MINUTE_REVENUE_TOTAL_SQL if job == "creation time" else streams_sql.MINUTE_REVENUE_LIVE_SQL)
    # One search document for each window, with its final total.
    indexed = revenue.indexed_documents(spark, f"{work}/search_index").drop("doc_id")
    assert sorted(indexed.collect()) == sorted(got.collect())


def test_a_stream_reads_its_own_table_only(spark, tmp_path):
    for name in ("readings", "readings-2", "readings_old"):
        spark.range(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    query = read_table_stream(spark, str(tmp_path), "readings").writeStream.format("memory").queryName("own_table").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("own_table").count() == 2


def test_a_table_that_fails_to_open_is_not_empty(spark, tmp_path, monkeypatch):
    assert if_written(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    schema = spark.range(1).schema
    assert keyed_merge.read_state(spark, str(tmp_path / "none"), schema).count() == 0

    def refused(self, *paths):
        raise PermissionError("no access")

    monkeypatch.setattr(type(spark.read), "parquet", refused)
    with pytest.raises(PermissionError):
        keyed_merge.read_state(spark, str(tmp_path / "none"), schema)


def test_times_are_cut_to_milliseconds(spark):
    ts = F.timestamp_micros(F.lit(1_700_000_000_123_999))
    assert spark.range(1).select(F.unix_micros(to_millis_precision(ts))).first()[0] == 1_700_000_000_123_000
