"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs."""

from streamtables.plans.devices_sql import PARSED_READINGS
from streamtables.plans.shop_sql import CURRENT_ORDERS, ORDER_CHANGES

MINUTE_REVENUE_LIVE_SQL = """
WITH feed AS (SELECT DISTINCT ON (msg_offset) * FROM order_feed ORDER BY msg_offset),
ch AS (
  SELECT source_ts_ms AS t, after.priceSum AS amt FROM feed WHERE op IN ('r', 'c', 'u')
  UNION ALL SELECT source_ts_ms, -before.priceSum FROM feed WHERE op IN ('u', 'd')
),
per AS (SELECT (t // 60000) * 60000 + 60000 AS e, sum(amt) AS net FROM ch GROUP BY 1)
SELECT strftime(make_timestamp(e * 1000), '%Y-%m-%d %H:%M') AS timeline,
       CAST(sum(net) OVER (ORDER BY e ROWS UNBOUNDED PRECEDING) AS DECIMAL(30,2)) AS t_money
FROM per
"""

INCREMENTAL_DEVICE_TOTALS_SQL = PARSED_READINGS + """
SELECT device, count(*) AS readings, sum(value::BIGINT) AS total, max(ts) AS last_ts FROM valid GROUP BY device
"""

CARRY_STATE_UPGRADE_SQL = PARSED_READINGS + """
SELECT device, count(*) AS readings, sum(value::BIGINT) AS total, max(value) AS max_value,
       sum(value::BIGINT) / count(*) AS mean_value
FROM valid GROUP BY device
"""

CITY_SPEND_SQL = """
WITH f AS (SELECT DISTINCT ON (msg_offset) * FROM order_feed ORDER BY msg_offset),
c AS (
  SELECT after AS image, 1 AS w FROM f WHERE op IN ('r', 'c', 'u')
  UNION ALL SELECT before, -1 FROM f WHERE op IN ('u', 'd')
)
SELECT u.city, CAST(sum(coalesce(image.priceSum, 0) * w) AS DECIMAL(30,2)) AS net_spend, count(*) AS changes
FROM c LEFT JOIN shop_users u ON u.userId = image.userId
WHERE image IS NOT NULL
GROUP BY u.city
"""

MINUTE_SALES_REPORT_SQL = CURRENT_ORDERS + """,
o AS (SELECT *, timestamps // 60000 AS m FROM cur_orders WHERE timestamps IS NOT NULL),
per_product AS (SELECT m, productId, sum(coalesce(productCount, 0)) AS units FROM o WHERE productId IS NOT NULL GROUP BY ALL),
top AS (SELECT m, productId FROM per_product QUALIFY row_number() OVER (PARTITION BY m ORDER BY units DESC, productId) = 1),
spends AS (SELECT m, priceSum, row_number() OVER w AS n, count(*) OVER (PARTITION BY m) AS total FROM o WHERE priceSum IS NOT NULL WINDOW w AS (PARTITION BY m ORDER BY priceSum)),
middle AS (SELECT m, priceSum FROM spends WHERE n = (total + 1) // 2)
SELECT strftime(make_timestamp((o.m + 1) * 60000000), '%Y-%m-%d %H:%M') AS timeline, count(*) AS lines,
       CAST(coalesce(sum(o.priceSum), 0) AS DECIMAL(30,2)) AS spend, any_value(middle.priceSum) AS median_spend, any_value(top.productId) AS top_product
FROM o LEFT JOIN middle ON o.m = middle.m LEFT JOIN top ON o.m = top.m GROUP BY o.m
"""

LAST_DAY_REVENUE_SQL = ORDER_CHANGES + """,
panes AS (SELECT ts // 60000 AS m, count(*) AS n, sum(coalesce(amt, 0) * w) AS net FROM changes WHERE ts IS NOT NULL GROUP BY 1),
windows AS (SELECT unnest(range(m - 1439, m + 1)) AS s, n, net FROM panes)
SELECT make_timestamp((s + 1440) * 60000000) AS window_end, CAST(sum(net) AS DECIMAL(30,2)) AS net_spend, CAST(sum(n) AS BIGINT) AS changes
FROM windows GROUP BY s
"""

DEVICE_TOTALS_ROLLBACK_SQL = PARSED_READINGS + """,
v AS (SELECT *, ts < '2026-03-11' OR ts >= '2026-03-16' AS sound FROM valid)
SELECT device, count(*) AS old_readings, CAST(sum(value) AS BIGINT) AS old_total, max(value) AS old_max, count(*) FILTER (sound) AS readings,
       CAST(coalesce(sum(value) FILTER (sound), 0) AS BIGINT) AS total, max(value) FILTER (sound) AS max_value
FROM v GROUP BY device
"""

ORDER_TOPIC_RELAY_SQL = """
WITH feed AS (SELECT DISTINCT ON (msg_offset) * FROM order_feed ORDER BY msg_offset),
c AS (
  SELECT msg_partition AS p, msg_offset, 1 AS half, CASE WHEN source_ts_ms < epoch_ms(TIMESTAMP '2026-03-16') THEN 1 ELSE 2 END AS run,
         CASE WHEN op = 'u' THEN '+U' ELSE '+I' END AS _op, after AS image FROM feed WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL
  UNION ALL
  SELECT msg_partition, msg_offset, 0, CASE WHEN source_ts_ms < epoch_ms(TIMESTAMP '2026-03-16') THEN 1 ELSE 2 END,
         CASE WHEN op = 'u' THEN '-U' ELSE '-D' END, before FROM feed WHERE op IN ('u', 'd') AND before IS NOT NULL
)
SELECT p AS topic_partition, row_number() OVER (PARTITION BY p ORDER BY run, msg_offset, half) - 1 AS topic_offset, run, _op, image.* FROM c
"""
