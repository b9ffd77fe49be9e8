"""Jobs that run as Structured Streaming queries over a deployment's tables.

Each reads its table as a file stream with a declared schema, keeps its state and
input position in a checkpoint under the shared folder, and returns the resulting
table as a DataFrame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.operators.stateful import sql_over
from streamtables.plans import devices, shop
from streamtables.sources.tables import read_table, read_table_stream
from streamtables.streaming import alerts, detail_changes, feeds, ingest, keyed_index, keyed_totals, last_day, person_state, revenue, review_lines, window_reports, windows_stream

from streamtables.streaming.feed_rows import Feed

session.ship_with_tasks(__name__)


def incremental_device_totals(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per-device count, sum and latest time of valid readings, maintained incrementally.

    Every call is one run: it reads only reading files not yet processed, continues
    from the checkpointed state and returns the totals after the run.
    """
    work = work or session.stable_dir(spark, "incremental_device_totals", base)
    stream = read_table_stream(spark, base, "device_readings")
    keyed_totals.run_device_totals(spark, stream, f"{work}/checkpoint", f"{work}/totals")
    return keyed_totals.device_totals_table(spark, f"{work}/totals").select("device", "readings", "total", "last_ts")


def carry_state_upgrade(spark: SparkSession, base: str, cutoff: str = "2026-03-16 00:00:00",
                        work: str | None = None) -> DataFrame:
    """Run the totals job on readings before ``cutoff`` and stop it; export its keyed
    state as a table; start the changed job (which adds a mean) seeded from that
    table on the remaining readings.  Returns the changed job's final table."""
    work = work or session.job_dir(spark, "carry_state_upgrade")
    before = read_table_stream(spark, base, "device_readings").where(F.col("ts") < F.lit(cutoff).cast("timestamp"))
    keyed_totals.run_device_totals(spark, before, f"{work}/run1/checkpoint", f"{work}/run1/totals")
    seed = keyed_totals.export_state(spark, f"{work}/run1/checkpoint")
    seed.write.mode("overwrite").parquet(f"{work}/exported_state")
    carried = spark.read.parquet(f"{work}/exported_state")
    after = read_table_stream(spark, base, "device_readings").where(F.col("ts") >= F.lit(cutoff).cast("timestamp"))
    keyed_totals.run_upgraded_totals(spark, after, carried, f"{work}/run2/checkpoint", f"{work}/run2/totals")
    final = keyed_totals.latest_per_key(spark, f"{work}/run2/totals", "device", keyed_totals.TOTALS_WITH_MEAN_SCHEMA)
    return final.select("device", "readings", "total", "max_value", "mean_value")


def totals_without_faulty_run(spark: SparkSession, landings: Sequence[str], faulty: int, work: str) -> DataFrame:
    """Take the totals job back to the savepoint before a faulty load and go on without its readings.

    Each folder of ``landings`` has the ``device_readings`` of one run.  Returns every device's
    figures after all runs (``old_``) and those after the return to the savepoint before run
    number ``faulty`` (from 0) and the runs after it.
    """
    savepoints = []
    landed = f"{work}/landed"
    for run, folder in enumerate(landings):
        # The job follows one folder, to which each run adds its readings.
        read_table(spark, folder, "device_readings").write.mode("overwrite").parquet(f"{landed}/device_readings-{run}.parquet")
        keyed_totals.run_device_totals(spark, read_table_stream(spark, landed, "device_readings"), f"{work}/checkpoint", f"{work}/totals")
        savepoints.append(keyed_totals.last_batch(spark, f"{work}/totals"))
    old = keyed_totals.device_totals_table(spark, f"{work}/totals")
    before = savepoints[faulty - 1] if faulty else None
    state = old.limit(0) if before is None else keyed_totals.export_state(spark, f"{work}/checkpoint", before)
    state.write.mode("overwrite").parquet(f"{work}/savepoint")
    seed = spark.read.schema(state.schema).parquet(f"{work}/savepoint")
    for run, folder in enumerate(landings):
        if run > faulty:
            read_table(spark, folder, "device_readings").write.mode("overwrite").parquet(f"{work}/again/device_readings-{run}.parquet")
    if faulty + 1 < len(landings):
        keyed_totals.run_from_savepoint(spark, read_table_stream(spark, f"{work}/again", "device_readings"), seed, f"{work}/checkpoint-again", f"{work}/totals-again")
        seed = keyed_totals.device_totals_table(spark, f"{work}/totals-again")
    renamed = old.select("device", F.col("readings").alias("old_readings"), F.col("total").alias("old_total"), F.col("max_value").alias("old_max"))
    new = seed.select("device", "readings", "total", "max_value")
    return renamed.join(new, "device", "left").fillna(0, ["readings", "total"])


def last_day_revenue(spark: SparkSession, landing: str, work: str) -> DataFrame:
    """Revenue of the 24 hours before every minute, from JSON-lines files; each call reads the new files."""
    last_day.run_sliding_revenue(spark, landing, work)
    return last_day.sliding_revenue(spark, work)


def minute_revenue_live(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streaming running total of signed spend per one-minute window of commit time."""
    work = work or session.stable_dir(spark, "minute_revenue_live", base)
    feed = read_table_stream(spark, base, "order_feed")
    revenue.run_live_revenue(spark, feed, f"{work}/checkpoint", f"{work}/windows", index=f"{work}/search_index")
    return revenue.live_revenue_table(spark, f"{work}/windows")


def index_minute_revenue(spark: SparkSession, base: str, work: str) -> DataFrame:
    """Streaming running total of signed spend per one-minute window of creation time, indexed
    as one search document per window.  Further calls with the same ``work`` continue."""
    feed = read_table_stream(spark, base, "order_feed")
    revenue.run_live_revenue(spark, feed, f"{work}/checkpoint", f"{work}/windows", f"{work}/search_index", time="timestamps")
    return revenue.indexed_documents(spark, f"{work}/search_index")


def ingest_demo_people(spark: SparkSession, base: str, work: str, run: int) -> DataFrame:
    """Ingest the demo lines that landed since the last run; returns the people of all runs."""
    ingest.run_demo_ingest(spark, read_table_stream(spark, base, "demo_lines"), work, run)
    return ingest.ingested_people(spark, work)


def top_regions_by_spend_stream(spark: SparkSession, base: str, work: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep current orders from the feed and rank regions by spend again after each micro-batch."""
    work = work or session.stable_dir(spark, "top_regions_by_spend_stream", base)
    feed = read_table_stream(spark, base, "order_feed", max_files_per_trigger)
    schema = T.StructType([feed.schema["after"].dataType[f] for f in cl.ORDER_FIELDS])
    feeds.run_ranking(spark, feed, work, schema, shop.rank_regions)
    return feeds.latest_ranking(spark, work)


def device_hourly_stats_stream(spark: SparkSession, base: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly statistics per device, published as the watermark passes and corrected by late readings."""
    work = work or session.stable_dir(spark, "device_hourly_stats_stream", base)
    readings = devices.valid_readings(read_table_stream(spark, base, "device_readings", max_files_per_trigger))
    windows_stream.run_hourly_stats(spark, readings, work)
    return windows_stream.hourly_stats(spark, work)


def order_review_detail_stream(spark: SparkSession, base: str, work: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Join the order and review change feeds as streams and publish the detail changelog.

    Returns the published changelog netted by row: each live joined row once, with
    ``copies`` = the number of (order, review) pairs that give it.
    """
    from streamtables.sources import catalog
    from streamtables.streaming import detail_join

    work = work or session.stable_dir(spark, "order_review_detail_stream", base)
    catalog.ensure_database(spark, "shop", session.job_dir(spark, "catalog/shop.db", fresh=False))
    table = f"shop.order_review_detail_{hashlib.sha1(work.encode()).hexdigest()[:8]}"
    detail_join.declare_detail_table(spark, table, f"{work}/detail_table")
    orders = read_table_stream(spark, base, "order_feed", max_files_per_trigger)
    reviews = read_table_stream(spark, base, "review_feed", max_files_per_trigger)
    job = detail_join.run_detail_join(spark, orders, reviews, work, table=table)
    return detail_join.published_detail(spark, job.topic)


def order_review_detail_stream_changes(spark: SparkSession, base: str, work: str | None = None,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Every message that adds or retracts a joined order-review row, in commit order."""
    work = work or session.stable_dir(spark, "order_review_detail_stream_changes", base)
    orders, reviews = (read_table_stream(spark, base, name, max_files_per_trigger) for name in ("order_feed", "review_feed"))
    detail_changes.run_detail_changes(spark, orders, reviews, work)
    return detail_changes.published_changes(spark, work)


def review_order_lines_stream(spark: SparkSession, base: str, work: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each review with the order lines of its checkout as they stood when it was written."""
    work = work or session.stable_dir(spark, "review_order_lines_stream", base)
    orders, reviews = (read_table_stream(spark, base, name, max_files_per_trigger) for name in ("order_feed", "review_feed"))
    review_lines.run_review_lines(spark, orders, reviews, work)
    return review_lines.review_lines(spark, work)


SALES_REPORT = T.StructType([
    T.StructField("timeline", T.StringType()), T.StructField("lines", T.LongType()), T.StructField("spend", T.DecimalType(30, 2)),
    T.StructField("median_spend", T.DecimalType(10, 2)), T.StructField("top_product", T.IntegerType()),
])


def sales_report(start_ms: int, orders: pd.DataFrame) -> dict:
    """Lines, spend, median spend (the lower of two) and the product with the most units (the smallest id of several)."""
    spends = sorted(s for s in orders["priceSum"].tolist() if s is not None)
    units: dict[int, int] = {}
    for product, count in zip(orders["productId"].tolist(), orders["productCount"].tolist(), strict=True):
        if product == product and product is not None:
            units[int(product)] = units.get(int(product), 0) + (int(count) if count == count and count is not None else 0)
    return {
        "timeline": pd.Timestamp(start_ms + 60_000, unit="ms").strftime("%Y-%m-%d %H:%M"), "lines": len(orders), "spend": sum(spends, Decimal(0)),
        "median_spend": spends[(len(spends) - 1) // 2] if spends else None, "top_product": min(units, key=lambda p: (-units[p], p), default=None),
    }


def minute_sales_report_stream(spark: SparkSession, base: str, work: str | None = None, max_files_per_trigger: int | None = None,
                               report: window_reports.UserReport = sales_report, schema: T.StructType = SALES_REPORT) -> DataFrame:
    """What a user function makes of the current orders of each minute, once the minute has closed.

    Orders that land, change or go later correct the reports of their minutes.
    """
    work = work or session.stable_dir(spark, "minute_sales_report_stream", base)
    fields = T.StructType([f for f in cl.ORDER_SCHEMA.fields if f.name in ("id", "timestamps", "productId", "productCount", "priceSum")])
    orders = Feed(read_table_stream(spark, base, "order_feed", max_files_per_trigger), fields)
    reports = window_reports.WindowReports(work, T.StructType([*fields.fields, T.StructField("_w", T.IntegerType())]), "timestamps", 60_000, 1000, report, schema)
    window_reports.run_window_reports(spark, orders, reports)
    return reports.table(spark)


def device_incidents_stream(spark: SparkSession, base: str, work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """When each device's rising values first raised an alert, how high they went, and when they dropped."""
    work = work or session.stable_dir(spark, "device_incidents_stream", base)
    readings = devices.valid_readings(read_table_stream(spark, base, "device_readings", max_files_per_trigger))
    alerts.run_rising(spark, readings, "device", "ts", "reading_no", "value", work)
    return alerts.incidents(spark, work).withColumnRenamed("key", "device")


def device_running_index_stream(spark: SparkSession, base: str, cutoff: str = "2026-03-16 00:00:00",
                                work: str | None = None) -> DataFrame:
    """Number each device's readings with a streaming job, then change the job.

    The first version numbers readings before ``cutoff`` and stops.  The second continues from
    its rows, numbers all others, however late they land, and also keeps the sum of the numbers.
    """
    work = work or session.stable_dir(spark, "device_running_index_stream", base)
    readings = read_table_stream(spark, base, "device_readings").select("reading_no", "device", "ts")
    if not keyed_index.has_sums(spark, work):
        keyed_index.run_numbers(spark, readings.where(F.col("ts") < F.lit(cutoff).cast("timestamp")), work)
    keyed_index.run_numbers_and_sums(spark, readings, work)
    return keyed_index.numbered_readings(spark, work)


def person_state_stream(spark: SparkSession, base: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each person event with what is then known of the person: the age before, the latest five
    ages, how often the name has come, and the least and greatest age."""
    work = work or session.stable_dir(spark, "person_state_stream", base)
    person_state.run_person_state(spark, read_table_stream(spark, base, "person_events", max_files_per_trigger), work)
    return person_state.person_states(spark, work)


CITY_SPEND_SQL = """
SELECT u.city, CAST(sum(coalesce(c.priceSum, 0) * c.weight) AS DECIMAL(30,2)) AS net_spend, count(*) AS changes
FROM order_changes c LEFT JOIN users u ON c.userId = u.userId
GROUP BY u.city
"""


def city_spend_stream_sql(spark: SparkSession, base: str, query: str = CITY_SPEND_SQL, work: str | None = None) -> DataFrame:
    """User SQL with grouping over a streaming view of signed order changes and a view of the
    users (default: net spend by city); each text of a query keeps its own state."""
    work = work or session.stable_dir(spark, "city_spend_stream_sql", base)
    feeds.run_expand(spark, read_table_stream(spark, base, "order_feed"), work, ("id", "userId", "priceSum"))
    changes = feeds.changelog_stream(spark, work).where("id IS NOT NULL").withColumn("weight", cl.weight())
    answer = sql_over(spark, query, order_changes=changes, users=read_table(spark, base, "shop_users"))
    return feeds.run_totals(spark, answer, f"{work}/query-{hashlib.sha1(query.encode()).hexdigest()[:12]}")
