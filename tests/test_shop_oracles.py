"""Shop feed jobs against reference SQL run in DuckDB over the same tables."""

import pytest

from streamtables.plans import shop, shop_sql
from tests.oracle import assert_same

CASES = [
    ("minute_revenue_total", shop_sql.MINUTE_REVENUE_TOTAL_SQL),
    ("revenue_per_minute", shop_sql.REVENUE_PER_MINUTE_SQL),
    ("hourly_category_revenue", shop_sql.HOURLY_CATEGORY_REVENUE_SQL),
    ("net_spend_by_user", shop_sql.NET_SPEND_BY_USER_SQL),
    ("materialize_orders", shop_sql.MATERIALIZE_ORDERS_SQL),
    ("materialize_reviews", shop_sql.MATERIALIZE_REVIEWS_SQL),
    ("expand_order_feed", shop_sql.EXPAND_ORDER_FEED_SQL),
    ("order_change_audit", shop_sql.ORDER_CHANGE_AUDIT_SQL),
    ("feed_consistency_check", shop_sql.FEED_CONSISTENCY_CHECK_SQL),
    ("late_change_audit", shop_sql.LATE_CHANGE_AUDIT_SQL),
    ("checkout_totals", shop_sql.CHECKOUT_TOTALS_SQL),
    ("order_review_detail", shop_sql.ORDER_REVIEW_DETAIL_SQL),
    ("order_review_detail_net", shop_sql.ORDER_REVIEW_DETAIL_NET_SQL),
    ("merchant_detail_scores", shop_sql.MERCHANT_DETAIL_SCORES_SQL),
    ("review_scores_by_product", shop_sql.REVIEW_SCORES_BY_PRODUCT_SQL),
    ("top_regions_by_spend", shop_sql.TOP_REGIONS_BY_SPEND_SQL),
    ("top_products_by_count", shop_sql.TOP_PRODUCTS_BY_COUNT_SQL),
    ("top_categories_by_education", shop_sql.TOP_CATEGORIES_BY_EDUCATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(getattr(shop, name)(spark, base), base, sql)
