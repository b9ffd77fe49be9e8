"""A topic in a folder keeps its order, and its consumers read every message once."""

import pytest
from pyspark.sql import functions as F

from streamtables.plans import relay, streams_sql
from streamtables.sinks.topic_log import Consumer, TopicLog
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_relayed_changes_are_read_once_and_in_order(spark, data_root, tmp_path, scale):
    base = f"{data_root}/{scale}"
    assert_same(relay.order_topic_relay(spark, base, work=str(tmp_path)), base, streams_sql.ORDER_TOPIC_RELAY_SQL)
    # A third poll without new messages reads nothing.
    assert Consumer(TopicLog(spark, f"{tmp_path}/topic"), "relay").poll(3).isEmpty()


def _messages(spark, *numbers):
    rows = [(n % 2, f"k{n}", f"v{n}", n) for n in numbers]
    return spark.createDataFrame(rows, "partition int, key string, value string, n int").repartition(3)


def test_consumers_start_where_they_are_told(spark, tmp_path):
    topic = TopicLog(spark, str(tmp_path))
    topic.append(_messages(spark, 5, 1, 4, 3), ["n"], 1)
    first = Consumer(topic, "first")
    assert sorted(map(tuple, first.poll(1).select("partition", "offset", "value").collect())) == [(0, 0, "v4"), (1, 0, "v1"), (1, 1, "v3"), (1, 2, "v5")]
    topic.append(_messages(spark, 2, 9), ["n"], 2)
    # The same append again, as after a failure, replaces the first attempt.
    topic.append(_messages(spark, 2, 9), ["n"], 2)
    assert sorted(map(tuple, first.poll(2).select("partition", "offset", "value").collect())) == [(0, 1, "v2"), (1, 3, "v9")]
    # A poll that failed is taken again from the same place.
    assert first.poll(2).count() == 2
    start = spark.createDataFrame([(1, 2)], "partition int, next long")
    assert sorted(r["value"] for r in topic.read(start).collect()) == ["v2", "v4", "v5", "v9"]
    files = topic._stored("messages", "partition int, offset long, value string, append int").where("append = 1").withColumn("file", F.input_file_name()).collect()
    for name in {r["file"] for r in files}:
        places = [(r["partition"], r["offset"]) for r in files if r["file"] == name]
        assert places == sorted(places)
