"""Streaming jobs: final tables equal batch SQL; repeated runs neither lose nor double count."""

import pytest
from pyspark.sql import functions as F

from streamtables.plans import streams, streams_sql
from streamtables.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_minute_revenue_live_equals_batch(spark, data_root, tmp_path, scale):
    base = f"{data_root}/{scale}"
    work = str(tmp_path / "live")
    assert_same(streams.minute_revenue_live(spark, base, work=work), base, streams_sql.MINUTE_REVENUE_LIVE_SQL)
    # A second run finds no new input and returns the same table.
    assert_same(streams.minute_revenue_live(spark, base, work=work), base, streams_sql.MINUTE_REVENUE_LIVE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_carry_state_upgrade_equals_one_run(spark, data_root, tmp_path, scale):
    base = f"{data_root}/{scale}"
    got = streams.carry_state_upgrade(spark, base, work=str(tmp_path / "carry"))
    assert_same(got, base, streams_sql.CARRY_STATE_UPGRADE_SQL)


def test_incremental_runs_equal_one_run(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    landing = tmp_path / "landing"
    readings = read_table(spark, base, "device_readings")
    parts = [
        readings.where(F.col("ts") < "2026-03-11"),
        readings.where((F.col("ts") >= "2026-03-11") & (F.col("ts") < "2026-03-21")),
        readings.where(F.col("ts") >= "2026-03-21"),
    ]
    work = str(tmp_path / "work")
    for i, part in enumerate(parts):
        part.write.parquet(str(landing / f"device_readings-{i}.parquet"))
        if i == 2:
            # The second part arrives again: every reading in it must still count once.
            parts[1].write.parquet(str(landing / "device_readings-1-again.parquet"))
        got = streams.incremental_device_totals(spark, str(landing), work=work)
    assert_same(got, base, streams_sql.INCREMENTAL_DEVICE_TOTALS_SQL)
    again = streams.incremental_device_totals(spark, str(landing), work=work)
    assert_same(again, base, streams_sql.INCREMENTAL_DEVICE_TOTALS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_index_across_topology_change(spark, data_root, tmp_path, scale):
    from streamtables.plans import devices_sql

    base = f"{data_root}/{scale}"
    got = streams.device_running_index_stream(spark, base, work=str(tmp_path / "idx"))
    assert_same(got, base, devices_sql.DEVICE_RUNNING_INDEX_SQL)
