"""Reference SQL (DuckDB dialect) for the customer and product analysis."""

from streamtables.plans.shop_sql import CURRENT_ORDERS, CURRENT_REVIEWS

BUYER_RETENTION_SQL = CURRENT_ORDERS + """,
o AS (SELECT userId, CAST(date_trunc('week', make_timestamp(timestamps * 1000)) AS DATE) AS week, coalesce(priceSum, 0) AS spend
      FROM cur_orders WHERE userId IS NOT NULL AND timestamps IS NOT NULL),
c AS (SELECT userId, min(week) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT cohort AS cohort_week, CAST((week - cohort) // 7 AS INT) AS weeks_after, any_value(n) AS cohort_size, count(DISTINCT userId) AS buyers,
       count(DISTINCT userId) / any_value(n) AS share, CAST(sum(spend) AS DECIMAL(30,2)) AS spend
FROM o JOIN c USING (userId) JOIN sizes USING (cohort) GROUP BY 1, 2
"""

PRODUCT_RECOMMENDATIONS_SQL = CURRENT_ORDERS + """,
basket AS (SELECT DISTINCT orderInformationId AS b, productId AS p FROM cur_orders WHERE orderInformationId IS NOT NULL AND productId IS NOT NULL),
together AS (SELECT x.p, y.p AS q, count(*) AS n FROM basket x JOIN basket y ON x.b = y.b AND x.p <> y.p GROUP BY ALL),
bought AS (SELECT DISTINCT userId, productId AS q FROM cur_orders WHERE userId IS NOT NULL AND productId IS NOT NULL),
scores AS (SELECT userId, p AS productId, sum(n) AS score FROM bought JOIN together USING (q)
           WHERE NOT EXISTS (SELECT 1 FROM bought AS own WHERE own.userId = bought.userId AND own.q = together.p) GROUP BY ALL)
SELECT userId, row_number() OVER (PARTITION BY userId ORDER BY score DESC, productId) AS rank, productId, score FROM scores QUALIFY rank <= 5
"""

UNMATCHED_REVIEWS_SQL = CURRENT_ORDERS + CURRENT_REVIEWS + """,
once AS (SELECT trim(before.orderInformationId, ' ') AS t FROM order_feed WHERE op IS NOT NULL
         UNION SELECT trim(after.orderInformationId, ' ') FROM order_feed WHERE op IS NOT NULL)
SELECT id AS review_id, userId, merchantId, orderInformationId,
       CASE WHEN coalesce(trim(orderInformationId, ' '), '') = '' THEN 'missing'
            WHEN trim(orderInformationId, ' ') IN (SELECT trim(orderInformationId, ' ') FROM cur_orders WHERE orderInformationId IS NOT NULL) THEN 'blanks'
            WHEN trim(orderInformationId, ' ') IN (SELECT t FROM once WHERE t IS NOT NULL) THEN 'deleted' ELSE 'unknown' END AS reason
FROM cur_reviews r WHERE NOT EXISTS (SELECT 1 FROM cur_orders o WHERE o.orderInformationId = r.orderInformationId)
"""

PRODUCT_BUYER_COUNTER_SQL = """
WITH m AS (SELECT DISTINCT msg_offset, after.id AS id, after.productId AS productId, after.userId AS userId
           FROM order_feed WHERE op IN ('r', 'c') AND after IS NOT NULL),
f AS (SELECT *, userId IS NOT NULL AND row_number() OVER (PARTITION BY productId, userId ORDER BY msg_offset) = 1 AS new_buyer FROM m)
SELECT msg_offset, id, productId, userId,
       CAST(sum(new_buyer::INT) OVER (PARTITION BY productId ORDER BY msg_offset) AS BIGINT) AS buyers, new_buyer
FROM f
"""
