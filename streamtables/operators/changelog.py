"""Change-data feeds as signed changelogs.

A feed message is an envelope ``(op, before, after)`` with ``op`` one of ``r``
(snapshot read), ``c`` (create), ``u`` (update), ``d`` (delete) or null (a
tombstone, which carries no change).  Expanded, each message becomes row kinds:

* ``r``/``c`` -> ``+I`` of ``after``
* ``u``       -> ``-U`` of ``before`` then ``+U`` of ``after``
* ``d``       -> ``-D`` of ``before``

``+I``/``+U`` weigh +1 and ``-U``/``-D`` weigh -1, so any aggregate that is linear
in its rows (sums, counts, joins) can be maintained under updates and deletes by
multiplying with the weight.  Redelivered messages are whole-row copies sharing
``msg_offset``; sums drop them first, while last-value aggregates (``max_by``) are
idempotent and skip that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.parsing import computed_once, whole_json

INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"
ROW_KINDS = (INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE)

#: Fields of the order-line row image, in declared order.
ORDER_FIELDS = (
    "id", "timestamps", "orderInformationId", "userId", "categoryId", "productId",
    "price", "productCount", "priceSum", "shipAddress", "receiverAddress",
)
#: Fields of the review row image, in declared order.
REVIEW_FIELDS = (
    "id", "userId", "productId", "described", "comment", "logisticsAttitude",
    "serviceAttitude", "merchantId", "orderInformationId",
)

ORDER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("timestamps", T.LongType()),
    T.StructField("orderInformationId", T.StringType()), T.StructField("userId", T.StringType()),
    T.StructField("categoryId", T.IntegerType()), T.StructField("productId", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("productCount", T.IntegerType()),
    T.StructField("priceSum", T.DecimalType(10, 2)), T.StructField("shipAddress", T.StringType()),
    T.StructField("receiverAddress", T.StringType()),
])
REVIEW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("userId", T.StringType()),
    T.StructField("productId", T.IntegerType()), T.StructField("described", T.IntegerType()),
    T.StructField("comment", T.StringType()), T.StructField("logisticsAttitude", T.IntegerType()),
    T.StructField("serviceAttitude", T.IntegerType()), T.StructField("merchantId", T.StringType()),
    T.StructField("orderInformationId", T.StringType()),
])


def weight(op_col: str | Column = "_op") -> Column:
    """+1 for ``+I``/``+U``, -1 for ``-U``/``-D``."""
    op = F.col(op_col) if isinstance(op_col, str) else op_col
    return F.when(op.isin(INSERT, UPDATE_AFTER), F.lit(1)).otherwise(F.lit(-1))


def drop_redeliveries(feed: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """Keep one copy of each message; copies share the offset and are identical.

    Because copies are whole-row equal, this is a hash ``distinct`` (combined
    map-side, then one shuffle spread by the offset), not a sort.  Project the
    columns a job needs first, so only those are read and shuffled.
    """
    if offset_col not in feed.columns:
        raise ValueError(f"{offset_col} must be kept to tell messages apart")
    return feed.distinct()


def narrow_feed(feed: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The message columns a changelog needs, with ``before``/``after`` cut to ``fields``.

    Nested-field pruning then reads only those fields from Parquet.
    """
    def image(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(*[F.col(f"{side}.{f}").alias(f) for f in fields]))

    base = ["msg_offset", "op", "source_pos"]
    return feed.select(*base, *[c for c in keep if c not in base], image("before").alias("before"),
                       image("after").alias("after"))


def change_key(op: str = "op", before: str = "before", after: str = "after", field: str = "id") -> Column:
    """The row key a message changes: ``after.field``, or ``before.field`` for deletes."""
    return F.when(F.col(op) == "d", F.col(f"{before}.{field}")).otherwise(F.col(f"{after}.{field}"))


def expand_envelope(
    feed: DataFrame,
    fields: Sequence[str],
    seq: Column | None = None,
    keep: Sequence[str] = (),
    op: str = "op",
    before: str = "before",
    after: str = "after",
) -> DataFrame:
    """Expand envelopes into one row per change: image fields, ``_op`` and ``_seq``.

    ``seq`` is the base sequence number of the message (for example
    ``2 * source_pos``); ``-U`` gets the base and ``+U`` the base plus one, so a
    retraction always directly precedes its replacement.  Tombstones and unknown
    ops give no row.  ``keep`` lists message columns copied onto every change.
    """
    base = seq if seq is not None else F.lit(None).cast("long")

    def change(image: str, kind: str, offset: int) -> Column:
        return F.struct(
            *[F.col(f"{image}.{f}").alias(f) for f in fields],
            F.lit(kind).alias("_op"),
            (base + F.lit(offset)).alias("_seq"),
        )

    changes = (
        F.when(F.col(op).isin("r", "c"), F.array(change(after, INSERT, 0)))
        .when(F.col(op) == "u", F.array(change(before, UPDATE_BEFORE, 0), change(after, UPDATE_AFTER, 1)))
        .when(F.col(op) == "d", F.array(change(before, DELETE, 0)))
    )
    return feed.select(*keep, F.inline(changes))


def signed_changes(feed: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicated feed expanded into changes with ``_op``, ``_seq`` and ``_w`` (the weight).

    Only ``fields`` of the images (and ``keep``) are read, deduplicated and expanded.
    """
    narrow = drop_redeliveries(narrow_feed(feed, fields, keep))
    return expand_envelope(narrow, fields, seq=F.col("source_pos") * 2, keep=keep).withColumn("_w", weight())


def latest_images(feed: DataFrame, key_field: str = "id", fields: Sequence[str] | None = None) -> DataFrame:
    """Per key, the message with the highest ``source_pos``: ``(key, op, after, source_pos)``.

    Tombstones are ignored.  ``max_by`` is idempotent, so redelivered copies need no
    separate dedupe; it also combines map-side, so a hot key is pre-aggregated
    before the shuffle.  With ``fields``, ``after`` keeps only those fields, so only
    they are read and shuffled.
    """
    after = F.col("after") if fields is None else F.when(
        F.col("after").isNotNull(), F.struct(*[F.col(f"after.{f}").alias(f) for f in fields]))
    msgs = feed.where(F.col("op").isNotNull()).select(
        change_key(field=key_field).alias("_key"), "op", after.alias("after"), "source_pos")
    return (
        msgs.groupBy("_key")
        .agg(F.max_by(F.struct("op", "after"), "source_pos").alias("_last"), F.max("source_pos").alias("source_pos"))
        .select(F.col("_key"), F.col("_last.op").alias("op"), F.col("_last.after").alias("after"), "source_pos")
    )


def materialize(feed: DataFrame, fields: Sequence[str], key_field: str = "id") -> DataFrame:
    """The current table a keyed change feed describes: latest image per key, deletes removed.

    Only ``fields`` of the images are read."""
    last = latest_images(feed, key_field, fields)
    return last.where(F.col("op") != "d").select(*[F.col(f"after.{f}").alias(f) for f in fields])


def net_rows(changes: DataFrame, columns: Sequence[str], weight_col: str = "_w", out: str = "net") -> DataFrame:
    """Sum weights per distinct row (nulls group together) and keep rows whose net is not 0."""
    return (
        changes.groupBy(*columns).agg(F.sum(weight_col).cast("long").alias(out))
        .where(F.col(out) != 0)
    )


def encode_changelog(changes: DataFrame, fields: Sequence[str], key_field: str = "id") -> DataFrame:
    """Changelog-json messages: ``key`` ``{"id":N}`` and ``value`` ``{"data": {...}, "op": kind}``.

    Nulls are written as JSON null and decimals as bare numbers keeping their scale.
    """
    data = F.struct(*[F.col(f) for f in fields])
    return changes.select(
        "_seq",
        F.to_json(F.struct(F.col(key_field).alias("id"))).alias("key"),
        F.to_json(F.struct(data.alias("data"), F.col("_op").alias("op")), {"ignoreNullFields": "false"}).alias("value"),
    )


def decode_changelog(messages: DataFrame, value_col: str, seq_col: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Parse changelog-json messages into ``(changes, rejects)``.

    A message is readable when its value is a JSON object whose ``data`` is an object
    and whose ``op`` is a row kind.  Fields map by name; numbers that do not fit their
    type become null, decimals round half up to the declared scale.  Rejects carry
    the sequence number and a reason.
    """
    parsed = computed_once(messages.select(F.col(seq_col).alias("_seq"), F.col(value_col).alias("_raw")), _v=whole_json(F.col("_raw")))
    data_kind = F.schema_of_variant(F.variant_get("_v", "$.data", "variant"))
    op = F.try_variant_get("_v", "$.op", "string")
    op_kind = F.schema_of_variant(F.variant_get("_v", "$.op", "variant"))
    reason = (
        F.when(F.col("_raw").isNull(), F.lit("null_value"))
        .when(F.col("_v").isNull() | ~F.schema_of_variant("_v").startswith("OBJECT"), F.lit("not_json_object"))
        .when(data_kind.isNull() | ~data_kind.startswith("OBJECT"), F.lit("data_not_object"))
        .when((op_kind != "STRING") | ~op.isin(*ROW_KINDS), F.lit("bad_op"))
    )
    tagged = computed_once(parsed, _reason=reason)
    changes = tagged.where(F.col("_reason").isNull()).select(
        *[F.try_variant_get("_v", f"$.data.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema.fields],
        op.alias("_op"),
        F.col("_seq").cast("long").alias("_seq"),
    )
    rejects = tagged.where(F.col("_reason").isNotNull()).select("_seq", "_raw", F.col("_reason").alias("reason"))
    return changes, rejects
