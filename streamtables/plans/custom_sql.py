"""Reference SQL (DuckDB dialect) for the jobs built from user logic with the default functions."""

RUNNING_AGGREGATE_CUSTOM_SQL = """
WITH ev AS (SELECT DISTINCT ON (arrival_no) arrival_no, id, age FROM person_events ORDER BY arrival_no)
SELECT arrival_no, id, age,
       avg(age) OVER (PARTITION BY id ORDER BY arrival_no ROWS UNBOUNDED PRECEDING) AS mean_age
FROM ev
"""

WINDOW_APPLY_CUSTOM_SQL = """
WITH feed AS (SELECT DISTINCT ON (msg_offset) * FROM order_feed ORDER BY msg_offset),
ch AS (
  SELECT after.timestamps AS t, after.productId AS p, coalesce(after.productCount, 0) AS u FROM feed WHERE op IN ('r','c','u')
  UNION ALL SELECT before.timestamps, before.productId, -coalesce(before.productCount, 0) FROM feed WHERE op IN ('u','d')
),
w AS (SELECT (t // 60000) * 60000 AS ws, p, u FROM ch WHERE t IS NOT NULL),
per_p AS (SELECT ws, p, sum(u) AS pu FROM w GROUP BY ws, p),
top AS (SELECT ws, min(p) FILTER (WHERE rk = 1) AS top_product
        FROM (SELECT *, rank() OVER (PARTITION BY ws ORDER BY pu DESC) AS rk FROM per_p) GROUP BY ws)
SELECT make_timestamp(w.ws * 1000) AS window_start, count(*) AS changes, sum(u)::BIGINT AS net_units,
       any_value(top.top_product)::INTEGER AS top_product
FROM w JOIN top USING (ws) GROUP BY w.ws
"""
