"""Jobs over the shop's order and review change feeds.

Inputs: ``order_feed`` and ``review_feed`` (one row per topic message, an envelope
``op``/``before``/``after`` plus ``msg_offset``, ``source_pos`` and ``source_ts_ms``)
and the ``shop_users`` dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtables import session
from streamtables.operators import changelog as cl
from streamtables.operators import joins, topk, windows
from streamtables.operators.ordered import previous_values
from streamtables.sources.tables import read_table


def _orders_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_feed")


def _reviews_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "review_feed")


def order_changes(feed: DataFrame, fields: tuple[str, ...] = cl.ORDER_FIELDS,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Signed order changes (redeliveries dropped) with ``_op``, ``_seq`` and weight ``_w``;
    only ``fields`` of the row images are read."""
    return cl.signed_changes(feed, fields, keep=keep)


def current_orders(spark: SparkSession, base: str, fields: tuple[str, ...] = cl.ORDER_FIELDS) -> DataFrame:
    """The current order lines (only ``fields`` are read)."""
    return cl.materialize(_orders_feed(spark, base), fields)


def current_reviews(spark: SparkSession, base: str) -> DataFrame:
    return cl.materialize(_reviews_feed(spark, base), cl.REVIEW_FIELDS)


# --- changelog tables -------------------------------------------------------------

def expand_order_feed(spark: SparkSession, base: str) -> DataFrame:
    """The order feed as a clean signed changelog: one row per change, redeliveries removed,
    ``_seq`` = 2 * log position (+1 for the after half of an update), ``commit_ms``."""
    feed = cl.narrow_feed(_orders_feed(spark, base), cl.ORDER_FIELDS, keep=("source_ts_ms",))
    changes = cl.expand_envelope(cl.drop_redeliveries(feed), cl.ORDER_FIELDS,
                                 seq=F.col("source_pos") * 2, keep=("source_ts_ms",))
    return changes.select(*cl.ORDER_FIELDS, "_op", "_seq", F.col("source_ts_ms").alias("commit_ms"))


def materialize_orders(spark: SparkSession, base: str) -> DataFrame:
    """The current order-line table: latest image per id by log position, deletes removed."""
    return current_orders(spark, base)


def materialize_reviews(spark: SparkSession, base: str) -> DataFrame:
    """The current review table: latest image per review id, deletes removed."""
    return current_reviews(spark, base)


def order_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """One row per order id summarising its change history."""
    msgs = cl.drop_redeliveries(_orders_feed(spark, base).where(F.col("op").isNotNull()).select(
        "msg_offset", cl.change_key().alias("id"), "op", "source_ts_ms", "source_pos"))
    return (
        msgs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("source_ts_ms").alias("first_commit_ms"),
            F.max("source_ts_ms").alias("last_commit_ms"),
            F.max_by("op", "source_pos").alias("last_op"),
            F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        )
        .select("id", "messages", "first_commit_ms", "last_commit_ms", "last_op",
                (F.col("last_op") != "d").alias("live"), "updates")
    )


def feed_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Write the inconsistent messages of the order feed to an audit table and return them."""
    audit = session.job_dir(spark, "feed_consistency_audit")
    found = inconsistent_messages(spark, base)
    found.write.mode("append").parquet(audit)
    return spark.read.schema(found.schema).parquet(audit)


def inconsistent_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages whose images do not follow from the same id's earlier messages.

    The previous image is the after image of the id's preceding message (by log
    position).  Issues: a create over a live row, an update/delete with no row, and
    an update/delete whose before image differs from the previous image.
    """
    msgs = _orders_feed(spark, base).where(F.col("op").isNotNull()).select(
        "msg_offset", cl.change_key().alias("id"), "op", "before", "after", "source_pos")
    with_prev = previous_values(msgs, ["id"], ["source_pos", "msg_offset"], {"_prev": "after"}, drop_copies=True)
    prev = F.col("_prev")
    issue = (
        F.when(F.col("op").isin("c", "r") & prev.isNotNull(), F.lit("create_over_live"))
        .when(F.col("op").isin("u", "d") & prev.isNull(), F.lit("change_without_row"))
        .when(F.col("op").isin("u", "d") & ~F.col("before").eqNullSafe(prev), F.lit("before_mismatch"))
    )
    return with_prev.select("msg_offset", "id", "op", issue.alias("issue")).where(F.col("issue").isNotNull())


# --- signed revenue ----------------------------------------------------------------

def minute_revenue_total(spark: SparkSession, base: str) -> DataFrame:
    """Running total of signed order spend per one-minute window of order creation time,
    labelled by the window's end minute; the total is never reset."""
    changes = order_changes(_orders_feed(spark, base), ("timestamps", "priceSum"))
    return windows.cumulative_window_total(changes, "timestamps", "priceSum", windows.MINUTE_MS)


def revenue_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Net signed spend and change count per one-minute window of order creation time."""
    changes = order_changes(_orders_feed(spark, base), ("timestamps", "priceSum"))
    per = windows.tumbling_totals(changes, "timestamps", windows.MINUTE_MS, "priceSum")
    return per.select(
        F.timestamp_millis("window_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_ms") + F.lit(windows.MINUTE_MS)).alias("window_end"),
        F.col("net").cast("decimal(30,2)").alias("net_spend"),
        F.col("changes").cast("long").alias("changes"),
    )


def hourly_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Net signed spend per product category and UTC hour of order creation time."""
    changes = order_changes(_orders_feed(spark, base), ("timestamps", "priceSum", "categoryId"))
    per = windows.tumbling_totals(changes, "timestamps", windows.HOUR_MS, "priceSum", keys=["categoryId"])
    return per.select("categoryId", F.timestamp_millis("window_ms").alias("hour_start"),
                      F.col("net").cast("decimal(30,2)").alias("net_spend"))


def net_spend_by_user(spark: SparkSession, base: str) -> DataFrame:
    """Signed spend and number of signed changes per user over the whole feed."""
    changes = order_changes(_orders_feed(spark, base), ("userId", "priceSum"))
    return changes.groupBy("userId").agg(
        F.sum(F.col("priceSum") * F.col("_w")).cast("decimal(30,2)").alias("net_spend"),
        F.count(F.lit(1)).alias("changes"),
    )


def late_change_audit(spark: SparkSession, base: str, size_ms: int = windows.MINUTE_MS,
                      delay_ms: int = 1000) -> DataFrame:
    """Order changes that a one-minute event-time window with a 1 s watermark would drop.

    Messages are taken in offset order; the watermark before a message is the
    greatest event time among all earlier messages' changes minus the delay.
    """
    msgs = cl.drop_redeliveries(cl.narrow_feed(_orders_feed(spark, base), ("timestamps",))).where(
        F.col("op").isNotNull())

    def ch(kind: str, image: str):
        return F.struct(F.lit(kind).alias("_op"), F.col(f"{image}.timestamps").alias("t"))

    changes = (
        F.when(F.col("op").isin("r", "c"), F.array(ch(cl.INSERT, "after")))
        .when(F.col("op") == "u", F.array(ch(cl.UPDATE_BEFORE, "before"), ch(cl.UPDATE_AFTER, "after")))
        .when(F.col("op") == "d", F.array(ch(cl.DELETE, "before")))
    )
    per_msg = msgs.select("msg_offset", changes.alias("_changes")).where(F.col("_changes").isNotNull())
    marked = windows.with_watermark_before(per_msg, "msg_offset", F.transform("_changes", lambda c: c["t"]), delay_ms)
    flat = marked.select("msg_offset", "watermark", F.inline("_changes"))
    window_end = windows.window_start_ms(F.col("t"), size_ms) + F.lit(size_ms)
    return flat.where(windows.is_late(F.col("t"), F.col("watermark"), size_ms)).select(
        "msg_offset", "_op", "t", window_end.alias("window_end"), "watermark")


# --- current-table analytics -------------------------------------------------------

def checkout_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per checkout: live order lines, units, spend and distinct users."""
    cur = current_orders(spark, base, ("orderInformationId", "productCount", "priceSum", "userId"))
    return cur.groupBy("orderInformationId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("productCount").cast("long").alias("units"),
        F.sum("priceSum").cast("decimal(30,2)").alias("spend"),
        F.countDistinct("userId").alias("users"),
    )


def order_review_detail(spark: SparkSession, base: str) -> DataFrame:
    """Current orders joined with current reviews on ``orderInformationId``: the detail rows."""
    return joins.order_review_detail(current_orders(spark, base), current_reviews(spark, base))


def order_review_detail_net(spark: SparkSession, base: str) -> DataFrame:
    """Distinct live detail rows with ``copies``, the number of (order, review) pairs giving each."""
    detail = joins.order_review_detail(current_orders(spark, base), current_reviews(spark, base),
                                       with_review_id=False)
    return detail.groupBy(*joins.DETAIL_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def merchant_detail_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per merchant over the detail rows: rows, reviewed spend and mean ratings."""
    detail = joins.order_review_detail(current_orders(spark, base), current_reviews(spark, base))
    return detail.groupBy("merchantId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("priceSum").cast("decimal(30,2)").alias("spend"),
        F.avg("described").alias("avg_described"),
        F.avg("logisticsAttitude").alias("avg_logistics"),
        F.avg("serviceAttitude").alias("avg_service"),
    )


def review_scores_by_product(spark: SparkSession, base: str) -> DataFrame:
    """Mean review ratings per product over the current reviews."""
    return current_reviews(spark, base).groupBy("productId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("described").alias("avg_described"),
        F.avg("logisticsAttitude").alias("avg_logistics"),
        F.avg("serviceAttitude").alias("avg_service"),
    )


def rank_regions(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` receiver addresses with the highest spend over the given current orders."""
    spend = orders.groupBy("receiverAddress").agg(F.sum("priceSum").cast("decimal(30,2)").alias("spend"))
    ranked = topk.top_n(spend, n, [F.col("spend").desc(), F.col("receiverAddress").asc_nulls_last()])
    return ranked.select("rank", "receiverAddress", "spend")


def top_regions_by_spend(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` receiver addresses with the highest spend over current orders."""
    return rank_regions(current_orders(spark, base, ("receiverAddress", "priceSum")), n)


def top_products_by_count(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units in current orders."""
    per = current_orders(spark, base, ("productId", "productCount")).groupBy("productId").agg(
        F.sum("productCount").cast("long").alias("units"), F.count(F.lit(1)).alias("line_count"))
    ranked = topk.top_n(per, n, [F.col("units").desc(), F.col("productId").asc_nulls_last()])
    return ranked.select("rank", "productId", "units", "line_count")


def education_level(col: str = "education"):
    """Education trimmed and lower-cased; ``unknown`` when missing or empty."""
    cleaned = F.lower(F.trim(F.col(col)))
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)


def top_categories_by_education(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per education level of the buyer, the ``n`` categories with the most units."""
    orders = current_orders(spark, base, ("userId", "categoryId", "productCount"))
    users = read_table(spark, base, "shop_users").select(F.col("userId").alias("_uid"), "education")
    joined = orders.join(users, orders["userId"] == users["_uid"], "left")
    per = joined.select(education_level().alias("education"), "categoryId", "productCount").groupBy(
        "education", "categoryId").agg(F.sum("productCount").cast("long").alias("units"))
    ranked = topk.top_n_per_group(per, ["education"], n,
                                  [F.col("units").desc(), F.col("categoryId").asc_nulls_last()])
    return ranked.select("education", "rank", "categoryId", "units")


# --- changelog export ----------------------------------------------------------------

def order_changelog_messages(feed: DataFrame) -> DataFrame:
    """Changelog-json messages for the order feed: ``_seq`` (2 * offset, +1 for ``+U``), key, value."""
    narrow = cl.drop_redeliveries(cl.narrow_feed(feed, cl.ORDER_FIELDS))
    changes = cl.expand_envelope(narrow, cl.ORDER_FIELDS, seq=F.col("msg_offset") * 2)
    return cl.encode_changelog(changes, cl.ORDER_FIELDS)


def order_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each order line, with the commit times between which it was valid.

    Each snapshot read, create or update starts a version and the line's next message ends
    it; a delete only ends one.  The current versions are the rows of the current table.
    """
    feed = read_table(spark, base, "order_feed")
    image = F.when(F.col("op") == "d", F.col("before")).when(F.col("op").isin("r", "c", "u"), F.col("after"))
    steps = feed.select("msg_offset", "op", "source_pos", "source_ts_ms", image.alias("image")).where("image IS NOT NULL").dropDuplicates(["msg_offset"])
    steps = steps.withColumn("id", F.col("image.id"))
    in_order = Window.partitionBy("id").orderBy("source_pos")
    starts = F.col("op") != "d"
    spans = steps.select(
        "image", starts.alias("starts"), F.count_if(starts).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("version"),
        F.col("source_ts_ms").alias("valid_from_ms"), F.lead("source_ts_ms").over(in_order).alias("valid_to_ms"),
        F.lead(F.lit(True), 1, False).over(in_order).alias("ended"),
    )
    return spans.where("starts").select(
        "image.id", "version", *[f"image.{f}" for f in cl.ORDER_FIELDS if f != "id"], "valid_from_ms", "valid_to_ms", (~F.col("ended")).alias("is_current"),
    )


def user_shopping_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per shop user: current orders, spend, favourite category, reviews and mean rating.

    Orders and reviews are summed up per user before the join, so neither multiplies the other.
    """
    orders = current_orders(spark, base, ("userId", "orderInformationId", "priceSum", "timestamps", "categoryId", "productCount"))
    bought = orders.groupBy("userId").agg(
        F.count(F.lit(1)).alias("order_lines"), F.count_distinct("orderInformationId").alias("checkouts"),
        F.sum("priceSum").alias("spend"), F.max("timestamps").alias("last_order_ms"),
    )
    units = orders.where("categoryId IS NOT NULL").groupBy("userId", "categoryId").agg(F.coalesce(F.sum("productCount"), F.lit(0)).alias("units"))
    liked = units.groupBy("userId").agg(F.max_by("categoryId", F.struct("units", -F.col("categoryId"))).alias("favourite_category"))
    rated = current_reviews(spark, base).groupBy("userId").agg(F.count(F.lit(1)).alias("reviews"), F.avg("described").alias("avg_described"))
    users = read_table(spark, base, "shop_users").select("userId", "nickname", "city")
    none = lambda name, kind="long": F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return users.join(bought, "userId", "left").join(liked, "userId", "left").join(rated, "userId", "left").select(
        "userId", "nickname", "city", none("order_lines"), none("checkouts"), none("spend", "decimal(30,2)"),
        "last_order_ms", "favourite_category", none("reviews"), "avg_described",
    )
