"""Order history and user profiles against the current tables; streams whose files land out of order."""

import pytest
from pyspark.sql import functions as F

from streamtables.plans import devices_sql, shop, shop_sql, streams
from streamtables.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_current_versions_are_the_current_table(spark, data_root, scale):
    history = shop.order_version_history(spark, f"{data_root}/{scale}").cache()
    # A message without the image it needs starts no version.
    current = shop.materialize_orders(spark, f"{data_root}/{scale}").where("id IS NOT NULL")
    versions = history.where("is_current").select(current.columns)
    assert versions.exceptAll(current).count() == current.exceptAll(versions).count() == 0
    per_id = history.groupBy("id").agg(F.count("*").alias("n"), F.max("version").alias("last"), F.count_if("is_current").alias("current"))
    assert per_id.where("n <> last OR current > 1").count() == 0
    assert history.where("valid_to_ms < valid_from_ms OR (is_current AND valid_to_ms IS NOT NULL)").count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profiles_add_up_to_the_current_tables(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    users = {r["userId"]: r for r in read_table(spark, base, "shop_users").collect()}
    orders, reviews = ([r for r in df.collect() if r["userId"] in users] for df in (shop.current_orders(spark, base), shop.current_reviews(spark, base)))
    profiles = {r["userId"]: r for r in shop.user_shopping_profile(spark, base).collect()}
    assert profiles.keys() == users.keys()
    for user, got in profiles.items():
        own, units = [o for o in orders if o["userId"] == user], {}
        for o in own:
            if o["categoryId"] is not None:
                units[o["categoryId"]] = units.get(o["categoryId"], 0) + (o["productCount"] or 0)
        assert got["order_lines"] == len(own) and got["spend"] == sum(o["priceSum"] or 0 for o in own)
        assert got["checkouts"] == len({o["orderInformationId"] for o in own} - {None})
        assert got["last_order_ms"] == max((o["timestamps"] for o in own if o["timestamps"] is not None), default=None)
        assert got["favourite_category"] == min(units, key=lambda c: (-units[c], c), default=None)
        rated = [r["described"] for r in reviews if r["userId"] == user]
        known = [d for d in rated if d is not None]
        assert got["reviews"] == len(rated) and got["avg_described"] == (pytest.approx(sum(known) / len(known)) if known else None)


@pytest.mark.parametrize(("job", "table", "time", "sql"), [
    ("top_regions_by_spend_stream", "order_feed", "source_ts_ms", shop_sql.TOP_REGIONS_BY_SPEND_SQL),
    ("device_hourly_stats_stream", "device_readings", "reading_no", devices_sql.DEVICE_HOURLY_STATS_SQL),
])
def test_streams_with_the_later_half_first(spark, data_root, tmp_path, job, table, time, sql):
    base, landing = f"{data_root}/sf0.001", tmp_path / "landing"
    rows = read_table(spark, base, table)
    middle = rows.approxQuantile(time, [0.5], 0.01)[0]
    for number, part in enumerate((rows.where(F.col(time) > middle), rows.where(F.col(time) <= middle))):
        part.write.parquet(str(landing / f"{table}-{number}.parquet"))
        got = getattr(streams, job)(spark, str(landing), work=str(tmp_path / "work"))
    assert_same(got, base, sql)
