"""Jobs from user logic against reference SQL or the batch computation."""

import pytest
from pyspark.sql import functions as F

from streamtables.plans import custom, custom_sql, shop_sql
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("rows_per_split", [None, 40])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_aggregate_custom(spark, data_root, scale, rows_per_split):
    base = f"{data_root}/{scale}"
    assert_same(custom.running_aggregate_custom(spark, base, rows_per_split=rows_per_split), base,
                custom_sql.RUNNING_AGGREGATE_CUSTOM_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_apply_custom(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(custom.window_apply_custom(spark, base), base, custom_sql.WINDOW_APPLY_CUSTOM_SQL)


def test_sql_over_views_counts_every_change(spark, data_root):
    base = f"{data_root}/sf0.01"
    total = custom.sql_over_views(spark, base).agg(F.sum("changes")).first()[0]
    _, expected = duckdb_rows(base, """
        WITH f AS (SELECT DISTINCT ON (msg_offset) * FROM order_feed ORDER BY msg_offset)
        SELECT sum(CASE op WHEN 'u' THEN 2 WHEN 'r' THEN 1 WHEN 'c' THEN 1 WHEN 'd' THEN 1 ELSE 0 END) FROM f""")
    assert total == expected[0][0]


def test_sql_over_views_counts_current_rows_once(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = custom.sql_over_views(spark, base).agg(F.sum("live_lines"), F.sum("reviews")).first()
    expected = [duckdb_rows(base, sql)[1] for sql in (shop_sql.MATERIALIZE_ORDERS_SQL, shop_sql.MATERIALIZE_REVIEWS_SQL)]
    assert tuple(found) == tuple(map(len, expected))
