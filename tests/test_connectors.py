"""Readers, writers and helper functions that have no job of their own."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.text import format_label, money_from_cents
from streamtables.sinks.catalog import insert_into
from streamtables.sinks.topics import topic_messages, write_topic
from streamtables.sources.files import read_int_lines, read_json_table
from streamtables.sources.topics import ConnectorUnavailable, read_topic
from streamtables.operators.windows import with_event_time


def test_read_int_lines(spark, tmp_path):
    # Readings made up for the test, including malformed ones.
    (tmp_path / "r.txt").write_text("5\n -7 \nabc\n\n2147483648\n")
    rows = sorted(read_int_lines(spark, str(tmp_path)).collect(), key=lambda r: r["line"])
    assert [(r["line"], r["value"], r["reason"]) for r in rows] == [
        ("", None, "empty"), (" -7 ", -7, None), ("2147483648", None, "out_of_range"), ("5", 5, None),
        ("abc", None, "not_integer")]


def test_read_json_table_keeps_bad_lines_aside(spark, tmp_path):
    (tmp_path / "p.json").write_text('{"id": "a", "age": 3}\n{"id": "b", "age": "x"}\n{cut\n')
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("age", T.IntegerType())])
    df = read_json_table(spark, str(tmp_path), schema)
    rows = {r["id"]: r for r in df.collect() if r["id"]}
    assert rows["a"]["age"] == 3 and rows["a"]["_corrupt"] is None
    bad = [r for r in df.collect() if r["_corrupt"] is not None]
    assert "{cut" in [r["_corrupt"] for r in bad]


def test_format_and_money(spark):
    row = spark.range(1).select(format_label("%08d", F.lit(7)).alias("a"), format_label("name%d", F.lit(3)).alias("b"),
                                money_from_cents(F.lit(1999), "3000").alias("c")).first()
    assert (row["a"], row["b"], str(row["c"])) == ("00000007", "name3", "3019.99")


def test_topic_messages_keep_a_key_in_one_partition(spark, tmp_path):
    df = spark.range(200).select((F.col("id") % 7).alias("k"), F.col("id").alias("seq"))
    msgs = topic_messages(df, F.col("k"), F.col("seq"), 4, order="seq")
    out = str(tmp_path / "topic")
    write_topic(msgs, "t", folder=out)
    back = spark.read.json(out).groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert back.where(F.col("p") > 1).count() == 0


def test_kafka_unavailable_is_reported(spark):
    with pytest.raises(ConnectorUnavailable):
        read_topic(spark, "shop.orders", {"kafka.bootstrap.servers": "localhost:1"}, streaming=False)


def test_insert_into_is_positional(spark, tmp_path):
    spark.sql(f"CREATE TABLE IF NOT EXISTS positional_t (a string, b int) USING parquet LOCATION '{tmp_path}/t'")
    insert_into(spark.createDataFrame([(1, "x")], "b int, a string").select("a", "b"), "positional_t")
    insert_into(spark.createDataFrame([("y", 2)], "p string, q int"), "positional_t")
    assert sorted(map(tuple, spark.table("positional_t").collect())) == [("x", 1), ("y", 2)]


def test_with_event_time(spark):
    df = with_event_time(spark.createDataFrame([(1605628800000,)], "ms long"), "ms", "3 seconds")
    assert str(df.first()["event_time"]) == "2020-11-17 16:00:00"


def test_snapshot_then_changes_nets_to_current_table(spark, data_root):
    from streamtables.operators import changelog as cl
    from streamtables.sources.jdbc import read_table_changes
    from streamtables.sources.tables import read_table
    from tests.oracle import assert_same
    from streamtables.plans import shop_sql

    base = f"{data_root}/sf0.01"
    feed = read_table(spark, base, "order_feed")
    cut = 6000
    snapshot = cl.materialize(feed.where(F.col("source_pos") <= cut), cl.ORDER_FIELDS)
    changes = read_table_changes(snapshot, feed, cl.ORDER_FIELDS, cut).withColumn("_w", cl.weight())
    netted = cl.net_rows(changes, cl.ORDER_FIELDS).where(F.col("net") == 1).drop("net")
    assert_same(netted, base, shop_sql.MATERIALIZE_ORDERS_SQL)
