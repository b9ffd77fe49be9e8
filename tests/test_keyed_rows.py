"""Streams whose files land in any order, over several runs, give the rows of one ordered pass."""

import time

import pytest
from pyspark.sql import functions as F

from streamtables.operators import ordered
from streamtables.operators.alerts import rising_alerts
from streamtables.plans import devices_sql, people_sql, streams, streams_sql
from streamtables.sources.tables import read_table
from tests.oracle import assert_same


def land_later_half_first(spark, base, name, order, landing, run):
    """Land the table in two runs, its later half first, with copies of some of it in the second."""
    rows = read_table(spark, base, name)
    middle = rows.select(F.percentile_approx(F.col(order).cast("double"), 0.5)).first()[0]
    late = F.col(order).cast("double") > middle
    rows.where(late).write.parquet(str(landing / f"{name}-0.parquet"))
    run()
    rows.where(~late | (F.xxhash64(order) % 20 == 0)).write.parquet(str(landing / f"{name}-1.parquet"))
    return run()


@pytest.mark.parametrize("rows_per_split", [None, 4])
def test_person_state_in_any_landing_order(spark, data_root, tmp_path, monkeypatch, rows_per_split):
    if rows_per_split:
        monkeypatch.setattr(ordered, "DEFAULT_ROWS_PER_SPLIT", rows_per_split)
    base, landing = f"{data_root}/odd", tmp_path / "landing"
    got = land_later_half_first(spark, base, "person_events", "arrival_no", landing,
                                lambda: streams.person_state_stream(spark, str(landing), work=str(tmp_path / "work")))
    assert_same(got, base, people_sql.PERSON_STATE_SQL)


def test_running_index_in_any_landing_order(spark, data_root, tmp_path):
    base, landing = f"{data_root}/odd", tmp_path / "landing"
    got = land_later_half_first(spark, base, "device_readings", "ts", landing,
                                lambda: streams.device_running_index_stream(spark, str(landing), work=str(tmp_path / "work")))
    assert_same(got, base, devices_sql.DEVICE_RUNNING_INDEX_SQL)


def test_user_sql_over_a_streaming_view(spark, data_root, tmp_path):
    base, landing = f"{data_root}/odd", tmp_path / "landing"
    read_table(spark, base, "shop_users").write.parquet(str(landing / "shop_users.parquet"))
    got = land_later_half_first(spark, base, "order_feed", "source_ts_ms", landing,
                                lambda: streams.city_spend_stream_sql(spark, str(landing), work=str(tmp_path / "work")))
    assert_same(got, base, streams_sql.CITY_SPEND_SQL)


def test_alerts_take_time_in_proportion_to_a_run(spark):
    # Made-up readings: one device whose values rise every 10 seconds without a drop.
    def alerts(n):
        rows = spark.range(1, n + 1).select(F.lit("d").alias("device"), F.timestamp_seconds(F.col("id") * 10).alias("ts"),
                                            F.col("id").alias("reading_no"), F.col("id").cast("int").alias("value"))
        start = time.monotonic()
        count = rising_alerts(rows, ["device"], "ts", ["ts", "reading_no"], "value", 10_000_000).count()
        return count, time.monotonic() - start

    assert alerts(1_000)[0] == 999
    count, seconds = alerts(100_000)
    assert count == 99_999
    assert seconds < 30
