"""Jobs built from user-supplied logic: a keyed stream processor with state and timers,
a user fold emitted with every row, a user function per event-time window, and
user SQL over registered views."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.operators.stateful import Fold, running_aggregate, sql_over, window_apply
from streamtables.plans.devices import valid_readings
from streamtables.plans.shop import current_orders, order_changes
from streamtables.sources.tables import read_table, read_table_stream
from streamtables.streaming import alerts as rising

session.ship_with_tasks(__name__)


def keyed_process_custom(spark: SparkSession, base: str, work: str | None = None, interval_s: int = 10) -> DataFrame:
    """Rising-value alerts from a keyed processor with state and timers, over two streams.

    Devices are followed by their reading values, persons by their recorded ages.  Values that
    rise for ``interval_s`` seconds without a drop raise an alert.  Rows that land late, in this
    run or a later one with the same ``work``, correct the alerts.
    """
    work = work or session.stable_dir(spark, "keyed_process_custom", base)
    readings = valid_readings(read_table_stream(spark, base, "device_readings"))
    rising.run_rising(spark, readings, "device", "ts", "reading_no", "value", f"{work}/devices", interval_s)
    ages = read_table_stream(spark, base, "person_events").where("age IS NOT NULL")
    rising.run_rising(spark, ages, "id", "createTime", "arrival_no", "age", f"{work}/persons", interval_s)
    found = [rising.alerts(spark, f"{work}/{kind}", interval_s).withColumn("kind", F.lit(kind[:-1])) for kind in ("devices", "persons")]
    return found[0].union(found[1]).select("kind", "key", "armed_at", "fired_at")


def _mean_fold() -> Fold:
    """Mean of the non-null ages so far: accumulator (count, sum)."""
    def add(acc, row):
        age = row["age"]
        return acc if age is None or pd.isna(age) else (acc[0] + 1, acc[1] + int(age))
    return Fold(
        zero=lambda: (0, 0),
        add=add,
        result=lambda acc: acc[1] / acc[0] if acc[0] else None,
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
    )


def running_aggregate_custom(spark: SparkSession, base: str, rows_per_split: int | None = None) -> DataFrame:
    """Each person event with the mean of that person's ages so far, from a user fold."""
    events = read_table(spark, base, "person_events").select(
        "arrival_no", "id", "age").distinct()
    kwargs = {"rows_per_split": rows_per_split} if rows_per_split else {}
    return running_aggregate(events, ["id"], ["arrival_no"], _mean_fold(), "mean_age", T.DoubleType(), **kwargs)


WINDOW_SUMMARY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("changes", T.LongType()),
    T.StructField("net_units", T.LongType()), T.StructField("top_product", T.IntegerType()),
])


def _summarize_window(start_ms: int, rows: pd.DataFrame) -> dict:
    """Changes, net units and the product with the most net units (lowest id on ties)."""
    units = rows["productCount"].to_numpy(dtype="float64", na_value=0.0) * rows["_w"].to_numpy(dtype="float64")
    products = rows["productId"].to_numpy(dtype="float64", na_value=np.nan)
    known = ~np.isnan(products)
    top = None
    if known.any():
        ids, inverse = np.unique(products[known], return_inverse=True)
        per_product = np.zeros(len(ids))
        np.add.at(per_product, inverse, units[known])
        best = per_product.max()
        nulls_total = units[~known].sum() if (~known).any() else None
        if nulls_total is None or nulls_total <= best:
            top = int(ids[per_product == best].min())
    return {"window_start": pd.Timestamp(start_ms, unit="ms"), "changes": len(rows),
            "net_units": int(units.sum()), "top_product": top}


def window_apply_custom(spark: SparkSession, base: str, size_ms: int = 60_000) -> DataFrame:
    """Per one-minute window of order creation time, a user summary of its signed changes."""
    changes = order_changes(read_table(spark, base, "order_feed")).select("timestamps", "productId",
                                                                          "productCount", "_w")
    return window_apply(changes, "timestamps", size_ms, _summarize_window, WINDOW_SUMMARY)


CITY_ACTIVITY_SQL = """
WITH activity AS (
  SELECT userId, 1 AS changes, priceSum * _w AS spend, 0 AS live_lines, 0 AS reviews FROM order_changes
  UNION ALL SELECT userId, 0, 0, 1, 0 FROM current_orders
  UNION ALL SELECT userId, 0, 0, 0, 1 FROM reviews
)
SELECT u.city, sum(a.changes) AS changes, CAST(sum(a.spend) AS DECIMAL(30,2)) AS net_spend,
       sum(a.live_lines) AS live_lines, sum(a.reviews) AS reviews
FROM activity a LEFT JOIN users u ON a.userId = u.userId
GROUP BY u.city
"""


def sql_over_views(spark: SparkSession, base: str, query: str = CITY_ACTIVITY_SQL) -> DataFrame:
    """User SQL over the feeds and tables registered as views (default: changes, net spend,
    current order lines and current reviews by the city of their user)."""
    return sql_over(
        spark, query,
        order_changes=order_changes(read_table(spark, base, "order_feed")),
        current_orders=current_orders(spark, base),
        reviews=cl.materialize(read_table(spark, base, "review_feed"), cl.REVIEW_FIELDS),
        users=read_table(spark, base, "shop_users"),
    )
