"""Hand-derived cases: small tables built here, with expected values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streamtables.functions.text import delimited_line
from streamtables.operators import alerts, changelog as cl, windows
from streamtables.operators.ordered import (
    last_n_values, pairwise_winner, previous_values, running_aggregates, running_map_entry,
)

START = dt.datetime(2026, 3, 1)


def _alerts(spark, readings):
    # Readings are (second, value) on key "k"; another key's reading at second 60 advances time.
    rows = [("k", START + dt.timedelta(seconds=s), i, v) for i, (s, v) in enumerate(readings)]
    rows.append(("other", START + dt.timedelta(seconds=60), 999, 0))
    df = spark.createDataFrame(rows, "device string, ts timestamp, reading_no long, value int")
    out = alerts.rising_alerts(df, ["device"], "ts", ["ts", "reading_no"], "value", 10_000_000)
    return sorted(int((r["fired_at"] - START).total_seconds()) for r in out.where(F.col("device") == "k").collect())


@pytest.mark.parametrize("readings,fired", [
    ([(0, 1), (3, 2), (6, 3)], [10]),
    ([(0, 5), (4, 5)], [10]),
    ([(0, 5), (4, 3)], []),
    ([(0, 5), (4, 3), (6, 4)], [16]),
    ([(0, 1), (5, 2), (12, 3)], [10, 22]),
    ([(0, 5), (10, 3)], [10]),
])
def test_rising_alert_cases(spark, readings, fired):
    assert _alerts(spark, readings) == fired


@pytest.fixture(scope="module")
def persons(spark):
    rows = [(1, "a", 30), (2, "b", 50), (3, "a", 20), (4, "c", 20), (5, "b", 40)]
    return spark.createDataFrame(rows, "n long, id string, age int")


def _col(df, name):
    return [r[name] for r in df.orderBy("n").collect()]


def test_person_state_cases(persons):
    assert _col(running_aggregates(persons, [], ["n"], {"m": ("max", "age")}), "m") == [30, 50, 50, 50, 50]
    assert _col(running_aggregates(persons, [], ["n"], {"m": ("min", "age")}), "m") == [30, 30, 20, 20, 20]
    assert _col(last_n_values(persons, [], ["n"], "id", 5, "ids"), "ids")[-1] == ["a", "b", "a", "c", "b"]
    assert _col(running_map_entry(persons, [], "id", ["n"], "age", "t"), "t") == [30, 50, 50, 20, 90]
    assert _col(previous_values(persons, ["id"], ["n"], {"p": "age"}), "p") == [None, None, 30, None, 50]
    older = pairwise_winner(persons, [], ["n"], "age", ["id", "age"], prefix="w_")
    assert list(zip(_col(older, "w_id"), _col(older, "w_age"))) == [
        ("a", 30), ("b", 50), ("b", 50), ("a", 20), ("b", 40)]


def test_keyed_sequence_cases(spark):
    seq = spark.createDataFrame([("k", i) for i in range(1, 6)], "key string, idx int")
    got = running_aggregates(seq, ["key"], ["idx"], {"s": ("sum", "idx"), "n": ("count", F.lit(1))})
    rows = got.orderBy("idx").collect()
    assert [r["s"] for r in rows] == [1, 3, 6, 10, 15]
    index = [r["n"] - 1 for r in rows][:4]
    assert index == [0, 1, 2, 3] and [i * (i + 1) // 2 for i in index] == [0, 1, 3, 6]


def test_minute_total_case(spark):
    changes = [(1_000, "+I", 10), (30_000, "+I", 20), (61_000, "+I", 5), (62_000, "-U", 5), (62_000, "+U", 7),
               (181_000, "+I", 1)]
    df = spark.createDataFrame(changes, "ts long, _op string, amount int").withColumn("_w", cl.weight())
    out = windows.cumulative_window_total(df, "ts", "amount")
    assert [(r[0], float(r[1])) for r in out.orderBy("timeline").collect()] == [
        ("1970-01-01 00:01", 30.0), ("1970-01-01 00:02", 37.0), ("1970-01-01 00:04", 38.0)]


@pytest.fixture(scope="module")
def demo_rows(spark):
    rows = [(f"{i:08d}", f"name{i}", i % 100, "男" if i % 2 == 0 else "女", f"address{i}", 1605628800000 + 2000 * i)
            for i in range(100)]
    return spark.createDataFrame(rows, "id string, name string, age int, gender string, address string, "
                                       "createTime long")


def test_demo_first_csv_line(demo_rows):
    line = demo_rows.select(delimited_line([F.col(c) for c in ["id", "name", "gender", "address", "createTime"]],
                                           ",").alias("l")).first()["l"]
    assert line == "00000000,name0,男,address0,1605628800000"


def test_demo_hopping_day_windows(demo_rows):
    out = windows.hop_counts(demo_rows, F.floor(F.col("createTime") / 1000), 86_400, 2)
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("s"), F.min("start_s").alias("lo"),
                    F.max("start_s").alias("hi"), F.count(F.when(F.col("cnt") == 100, 1)).alias("full")).first()
    assert (stats["n"], stats["s"], stats["full"]) == (43_299, 4_320_000, 43_101)
    assert dt.datetime.fromtimestamp(stats["lo"], dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") == "2020-11-16 16:00:02"
    assert dt.datetime.fromtimestamp(stats["hi"], dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") == "2020-11-17 16:03:18"


def test_demo_hopping_hour_windows(demo_rows):
    out = windows.hop_counts(demo_rows, F.floor(F.col("createTime") / 1000), 3_600, 2)
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.sum("cnt").alias("s")).first()
    assert (stats["n"], stats["s"]) == (1_899, 180_000)
