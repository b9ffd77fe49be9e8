"""Feed streams over several micro-batches, with redelivered files and restarts, equal the batch jobs."""

import pytest
from pyspark.sql import functions as F

from streamtables.operators import changelog as cl
from streamtables.plans import shop_sql, streams
from streamtables.sources.tables import read_table, read_table_stream
from streamtables.streaming import feeds
from tests.oracle import assert_same


def land(spark, base, landing, name, cuts):
    """Write a feed as several files split at source positions (one file per micro-batch)."""
    feed = read_table(spark, base, name)
    bounds = [None, *cuts, None]
    for i in range(len(bounds) - 1):
        part = feed
        if bounds[i] is not None:
            part = part.where(F.col("source_pos") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("source_pos") < bounds[i + 1])
        part.write.parquet(f"{landing}/{name}-{i}.parquet")
    # The first part arrives again later: replayed messages must change nothing.
    feed.where(F.col("source_pos") < cuts[0]).write.parquet(f"{landing}/{name}-{len(bounds)}-again.parquet")


@pytest.fixture(scope="module")
def landed(spark, data_root, tmp_path_factory):
    base = f"{data_root}/sf0.01"
    landing = str(tmp_path_factory.mktemp("landing"))
    land(spark, base, landing, "order_feed", [3000, 9000, 15000])
    land(spark, base, landing, "review_feed", [2000, 6000])
    return base, landing


def test_materialize_stream_equals_batch(spark, landed, tmp_path):
    base, landing = landed
    work = str(tmp_path / "orders")
    feed = read_table_stream(spark, landing, "order_feed", max_files_per_trigger=1)
    feeds.run_materialize(spark, feed, work, cl.ORDER_SCHEMA, buckets=4)
    assert_same(feeds.materialized_table(spark, work, cl.ORDER_SCHEMA).select(*cl.ORDER_FIELDS), base,
                shop_sql.MATERIALIZE_ORDERS_SQL)


def test_expand_stream_equals_batch(spark, landed, tmp_path):
    base, landing = landed
    work = str(tmp_path / "expand")
    feeds.run_expand(spark, read_table_stream(spark, landing, "order_feed", max_files_per_trigger=2), work)
    # A restart with nothing new appends nothing.
    feeds.run_expand(spark, read_table_stream(spark, landing, "order_feed", max_files_per_trigger=2), work)
    assert_same(feeds.changelog_table(spark, work), base, shop_sql.EXPAND_ORDER_FEED_SQL)


def test_detail_stream_over_batches_equals_live_join(spark, landed, tmp_path):
    base, landing = landed
    work = str(tmp_path / "detail")
    got = streams.order_review_detail_stream(spark, landing, work=work, max_files_per_trigger=1)
    assert_same(got, base, shop_sql.ORDER_REVIEW_DETAIL_NET_SQL)
    again = streams.order_review_detail_stream(spark, landing, work=work, max_files_per_trigger=1)
    assert_same(again, base, shop_sql.ORDER_REVIEW_DETAIL_NET_SQL)


def test_detail_stream_matches_fixed_example(spark, tmp_path):
    from streamtables.streaming import detail_join

    # Three batches of changes on both sides; the net join must be (A,15,2) and (A,15,3).
    orders = [
        (0, "c", 1, None, (1, "A", 10)), (1, "c", 2, None, (2, "B", 20)),
        (2, "u", 3, (1, "A", 10), (1, "A", 15)),
        (3, "d", 4, (2, "B", 20), None),
    ]
    reviews = [
        (0, "c", 1, None, (1, "A", 5)), (1, "c", 2, None, (2, "C", 1)),
        (2, "c", 3, None, (3, "A", 3)), (3, "c", 4, None, (4, "B", 4)),
        (4, "u", 5, (1, "A", 5), (1, "A", 2)),
    ]
    o_schema = "msg_offset long, op string, source_pos long, before struct<id:long,oid:string,v:int>, " \
               "after struct<id:long,oid:string,v:int>"
    o = spark.createDataFrame(orders, o_schema)
    r = spark.createDataFrame(reviews, o_schema)

    def to_feed(df, schema, value_field):
        def image(side):
            fields = []
            for f in schema.fields:
                src = {"id": f"{side}.id", "orderInformationId": f"{side}.oid", value_field: f"{side}.v"}.get(f.name)
                fields.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
            return F.when(F.col(side).isNotNull(), F.struct(*fields))
        return df.select("msg_offset", "op", "source_pos", image("before").alias("before"),
                         image("after").alias("after"))

    landing = tmp_path / "feeds"
    for batch in range(3):
        ob = to_feed(o.where(F.col("msg_offset").between(*[(0, 1), (2, 2), (3, 3)][batch])), cl.ORDER_SCHEMA, "price")
        rb = to_feed(r.where(F.col("msg_offset").between(*[(0, 1), (2, 3), (4, 4)][batch])), cl.REVIEW_SCHEMA,
                     "described")
        ob.write.parquet(str(landing / f"order_feed-{batch}.parquet"))
        rb.write.parquet(str(landing / f"review_feed-{batch}.parquet"))
    job = detail_join.run_detail_join(
        spark, read_table_stream(spark, str(landing), "order_feed", 1),
        read_table_stream(spark, str(landing), "review_feed", 1), str(tmp_path / "work"))
    rows = detail_join.published_detail(spark, job.topic).select("orderInformationId", "price", "described",
                                                                 "copies").collect()
    assert sorted((a, float(p), d, c) for a, p, d, c in rows) == [("A", 15.0, 2, 1), ("A", 15.0, 3, 1)]


def test_replayed_create_after_delete_stays_deleted(spark, tmp_path):
    # A tiny made-up feed: id 1 is created and deleted, then its create is replayed.
    schema = ("msg_offset long, op string, source_pos long, before struct<id:long,timestamps:long>, "
              "after struct<id:long,timestamps:long>")
    batches = [
        [(0, "c", 1, None, (1, 10)), (1, "c", 2, None, (2, 20)), (2, "d", 5, (1, 10), None)],
        [(0, "c", 1, None, (1, 10)), (3, "u", 6, (2, 20), (2, 21)), (4, None, 7, None, None)],
    ]
    landing = tmp_path / "feed"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        full = df.select(
            "msg_offset", "op", "source_pos",
            *[F.when(F.col(side).isNotNull(), F.struct(*[
                (F.col(f"{side}.{f.name}") if f.name in ("id", "timestamps") else F.lit(None)).cast(f.dataType)
                .alias(f.name) for f in cl.ORDER_SCHEMA.fields])).alias(side) for side in ("before", "after")])
        full.write.parquet(str(landing / f"order_feed-{i}.parquet"))
    work = str(tmp_path / "work")
    feeds.run_materialize(spark, read_table_stream(spark, str(landing), "order_feed", 1), work, cl.ORDER_SCHEMA,
                          buckets=2)
    rows = feeds.materialized_table(spark, work, cl.ORDER_SCHEMA).select("id", "timestamps").collect()
    assert sorted(map(tuple, rows)) == [(2, 21)]
