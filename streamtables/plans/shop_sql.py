"""Reference SQL (DuckDB dialect) stating what the shop jobs return.

Each constant is a plain query over views named after the tables; tests run it in
DuckDB and compare with the Spark job row for row.  Times use ``epoch_ms``
integers, so no time zone is involved.
"""

DEDUPED_ORDER_FEED = """
WITH feed AS (SELECT DISTINCT ON (msg_offset) * FROM order_feed ORDER BY msg_offset)
"""

ORDER_CHANGES = DEDUPED_ORDER_FEED + """,
changes AS (
  SELECT msg_offset, after.timestamps AS ts, after.priceSum AS amt, after.userId AS uid,
         after.categoryId AS cat, 1 AS w
  FROM feed WHERE op IN ('r', 'c')
  UNION ALL
  SELECT msg_offset, before.timestamps, before.priceSum, before.userId, before.categoryId, -1
  FROM feed WHERE op IN ('u', 'd')
  UNION ALL
  SELECT msg_offset, after.timestamps, after.priceSum, after.userId, after.categoryId, 1
  FROM feed WHERE op = 'u'
)
"""

MINUTE_REVENUE_TOTAL_SQL = ORDER_CHANGES + """
, per AS (SELECT (ts // 60000) * 60000 AS m, sum(amt * w) AS net FROM changes WHERE ts IS NOT NULL GROUP BY 1)
SELECT strftime(make_timestamp((m + 60000) * 1000), '%Y-%m-%d %H:%M') AS timeline,
       CAST(sum(net) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS t_money
FROM per
"""

REVENUE_PER_MINUTE_SQL = ORDER_CHANGES + """
SELECT make_timestamp(((ts // 60000) * 60000) * 1000) AS window_start,
       make_timestamp(((ts // 60000) * 60000 + 60000) * 1000) AS window_end,
       CAST(sum(amt * w) AS DECIMAL(30,2)) AS net_spend, count(*) AS changes
FROM changes WHERE ts IS NOT NULL GROUP BY ts // 60000
"""

HOURLY_CATEGORY_REVENUE_SQL = ORDER_CHANGES + """
SELECT cat AS categoryId, make_timestamp(((ts // 3600000) * 3600000) * 1000) AS hour_start,
       CAST(sum(amt * w) AS DECIMAL(30,2)) AS net_spend
FROM changes WHERE ts IS NOT NULL GROUP BY cat, ts // 3600000
"""

NET_SPEND_BY_USER_SQL = ORDER_CHANGES + """
SELECT uid AS userId, CAST(sum(amt * w) AS DECIMAL(30,2)) AS net_spend, count(*) AS changes
FROM changes GROUP BY uid
"""

CURRENT_ORDERS = """
WITH last AS (
  SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k, op, after,
         row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before.id ELSE after.id END
                            ORDER BY source_pos DESC) AS rn
  FROM order_feed WHERE op IS NOT NULL
),
cur_orders AS (SELECT after.* FROM last WHERE rn = 1 AND op <> 'd')
"""

CURRENT_REVIEWS = """
, rlast AS (
  SELECT op, after,
         row_number() OVER (PARTITION BY CASE WHEN op = 'd' THEN before.id ELSE after.id END
                            ORDER BY source_pos DESC) AS rn
  FROM review_feed WHERE op IS NOT NULL
),
cur_reviews AS (SELECT after.* FROM rlast WHERE rn = 1 AND op <> 'd')
"""

MATERIALIZE_ORDERS_SQL = CURRENT_ORDERS + "SELECT * FROM cur_orders"

MATERIALIZE_REVIEWS_SQL = "WITH _x AS (SELECT 1)" + CURRENT_REVIEWS + "SELECT * FROM cur_reviews"

EXPAND_ORDER_FEED_SQL = DEDUPED_ORDER_FEED + """
SELECT after.*, '+I' AS _op, 2 * source_pos AS _seq, source_ts_ms AS commit_ms FROM feed WHERE op IN ('r', 'c')
UNION ALL SELECT before.*, '-U', 2 * source_pos, source_ts_ms FROM feed WHERE op = 'u'
UNION ALL SELECT after.*, '+U', 2 * source_pos + 1, source_ts_ms FROM feed WHERE op = 'u'
UNION ALL SELECT before.*, '-D', 2 * source_pos, source_ts_ms FROM feed WHERE op = 'd'
"""

ORDER_CHANGE_AUDIT_SQL = DEDUPED_ORDER_FEED + """
SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, count(*) AS messages,
       min(source_ts_ms) AS first_commit_ms, max(source_ts_ms) AS last_commit_ms,
       arg_max(op, source_pos) AS last_op, arg_max(op, source_pos) <> 'd' AS live,
       count(*) FILTER (WHERE op = 'u') AS updates
FROM feed WHERE op IS NOT NULL GROUP BY 1
"""

FEED_CONSISTENCY_CHECK_SQL = DEDUPED_ORDER_FEED + """
, m AS (
  SELECT msg_offset, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id, op, before,
         lag(after) OVER (PARTITION BY CASE WHEN op = 'd' THEN before.id ELSE after.id END
                          ORDER BY source_pos, msg_offset) AS prev
  FROM feed WHERE op IS NOT NULL
)
SELECT msg_offset, id, op,
       CASE WHEN op IN ('c', 'r') AND prev IS NOT NULL THEN 'create_over_live'
            WHEN op IN ('u', 'd') AND prev IS NULL THEN 'change_without_row'
            WHEN op IN ('u', 'd') AND before IS DISTINCT FROM prev THEN 'before_mismatch' END AS issue
FROM m WHERE issue IS NOT NULL
"""

LATE_CHANGE_AUDIT_SQL = DEDUPED_ORDER_FEED + """
, ch AS (
  SELECT msg_offset, '+I' AS _op, after.timestamps AS t FROM feed WHERE op IN ('r', 'c')
  UNION ALL SELECT msg_offset, '-U', before.timestamps FROM feed WHERE op = 'u'
  UNION ALL SELECT msg_offset, '+U', after.timestamps FROM feed WHERE op = 'u'
  UNION ALL SELECT msg_offset, '-D', before.timestamps FROM feed WHERE op = 'd'
),
per_msg AS (SELECT msg_offset, max(t) AS mt FROM ch GROUP BY 1),
wm AS (SELECT msg_offset,
              max(mt) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark
       FROM per_msg)
SELECT ch.msg_offset, _op, t, (t // 60000) * 60000 + 60000 AS window_end, watermark
FROM ch JOIN wm USING (msg_offset)
WHERE (t // 60000) * 60000 + 60000 - 1 <= watermark
"""

CHECKOUT_TOTALS_SQL = CURRENT_ORDERS + """
SELECT orderInformationId, count(*) AS lines, sum(productCount) AS units,
       CAST(sum(priceSum) AS DECIMAL(30,2)) AS spend, count(DISTINCT userId) AS users
FROM cur_orders GROUP BY orderInformationId
"""

DETAIL = CURRENT_ORDERS + CURRENT_REVIEWS + """
, detail AS (
  SELECT o.id, r.id AS review_id, r.userId, r.described, r.comment AS evaluate, r.logisticsAttitude,
         r.serviceAttitude, r.merchantId, o.timestamps, o.orderInformationId, o.categoryId, o.productId,
         o.price, o.productCount, o.priceSum, o.shipAddress, o.receiverAddress
  FROM cur_orders o JOIN cur_reviews r ON o.orderInformationId = r.orderInformationId
)
"""

ORDER_REVIEW_DETAIL_SQL = DETAIL + "SELECT * FROM detail"

ORDER_REVIEW_DETAIL_NET_SQL = DETAIL + """
SELECT id, userId, described, evaluate, logisticsAttitude, serviceAttitude, merchantId, timestamps,
       orderInformationId, categoryId, productId, price, productCount, priceSum, shipAddress,
       receiverAddress, count(*) AS copies
FROM detail GROUP BY ALL
"""

MERCHANT_DETAIL_SCORES_SQL = DETAIL + """
SELECT merchantId, count(*) AS rows, CAST(sum(priceSum) AS DECIMAL(30,2)) AS spend,
       avg(described) AS avg_described, avg(logisticsAttitude) AS avg_logistics, avg(serviceAttitude) AS avg_service
FROM detail GROUP BY merchantId
"""

REVIEW_SCORES_BY_PRODUCT_SQL = "WITH _x AS (SELECT 1)" + CURRENT_REVIEWS + """
SELECT productId, count(*) AS reviews, avg(described) AS avg_described,
       avg(logisticsAttitude) AS avg_logistics, avg(serviceAttitude) AS avg_service
FROM cur_reviews GROUP BY productId
"""

TOP_REGIONS_BY_SPEND_SQL = CURRENT_ORDERS + """
, s AS (SELECT receiverAddress, CAST(sum(priceSum) AS DECIMAL(30,2)) AS spend FROM cur_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, encode(receiverAddress) ASC NULLS LAST) AS INTEGER) AS rank,
       receiverAddress, spend
FROM s QUALIFY rank <= 10
"""

TOP_PRODUCTS_BY_COUNT_SQL = CURRENT_ORDERS + """
, s AS (SELECT productId, sum(productCount) AS units, count(*) AS line_count FROM cur_orders GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC, productId ASC NULLS LAST) AS INTEGER) AS rank,
       productId, units, line_count
FROM s QUALIFY rank <= 10
"""

TOP_CATEGORIES_BY_EDUCATION_SQL = CURRENT_ORDERS + """
, j AS (
  SELECT coalesce(nullif(lower(trim(u.education)), ''), 'unknown') AS education, o.categoryId, o.productCount
  FROM cur_orders o LEFT JOIN shop_users u ON o.userId = u.userId
),
s AS (SELECT education, categoryId, sum(productCount) AS units FROM j GROUP BY 1, 2)
SELECT education,
       CAST(row_number() OVER (PARTITION BY education ORDER BY units DESC, categoryId ASC NULLS LAST) AS INTEGER) AS rank,
       categoryId, units
FROM s QUALIFY rank <= 3
"""
