"""Framed topic messages: ``byte 0 = 0``, a 4-byte big-endian schema id, then a UTF-8
JSON change envelope ``{"before", "after", "op", "ts_ms"}``.

Frames are checked in a fixed order and the first failing check names the reason.
Valid frames are decoded in one pass: every field is read from the parsed JSON
(a Spark ``VARIANT``) with its declared type, and fields that a frame's schema
version does not declare are null, so the schema id routes each frame to its own
field list without splitting the scan.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions.parsing import computed_once, whole_json
from streamtables.operators import changelog as cl

#: Rejection reasons, in the order they are checked.
TOMBSTONE, SHORT, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY = "tombstone", "short", "bad_magic", "unknown_schema", "bad_body"
ENVELOPE_OPS = ("c", "r", "u", "d")


def subject_of(topic: Column) -> Column:
    """The registry subject of a topic's message values."""
    return F.concat(topic, F.lit("-value"))


def frame_parts(frames: DataFrame, value_col: str = "frame_value") -> DataFrame:
    """Attach ``_schema_id`` (signed, from bytes 1-4), ``_body`` (UTF-8 text) and ``_env`` (parsed JSON)."""
    v = F.col(value_col)
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    schema_id = F.when(F.octet_length(v) >= 5, F.when(unsigned >= 2**31, unsigned - F.lit(2**32)).otherwise(unsigned))
    body = F.substring(v, 6, 2**31 - 1).cast("string")
    parts = frames.select("*", schema_id.cast("long").alias("_schema_id"), body.alias("_body"))
    return computed_once(parts, _env=F.when(F.is_valid_utf8("_body"), whole_json(F.col("_body"))))


def check_frames(frames: DataFrame, registry: DataFrame, value_col: str = "frame_value",
                 topic_col: str = "topic") -> DataFrame:
    """Frames with parts and ``reason`` (null for a valid frame).

    The registry (one row per schema version) is broadcast; it grows with schema
    versions, not with data.
    """
    parts = frame_parts(frames, value_col)
    known = F.broadcast(registry.select(F.col("schema_id").cast("long").alias("_known_id"),
                                        F.col("subject").alias("_known_subject")))
    joined = parts.join(known, (parts["_schema_id"] == known["_known_id"])
                        & (subject_of(parts[topic_col]) == known["_known_subject"]), "left")
    v = F.col(value_col)
    env_op = F.try_variant_get("_env", "$.op", "string")
    body_ok = (
        F.col("_env").isNotNull()
        & F.schema_of_variant("_env").startswith("OBJECT")
        & (F.schema_of_variant(F.variant_get("_env", "$.op", "variant")) == "STRING")
        & env_op.isin(*ENVELOPE_OPS)
    )
    reason = (
        F.when(v.isNull(), F.lit(TOMBSTONE))
        .when(F.octet_length(v) < 5, F.lit(SHORT))
        .when(F.hex(F.substring(v, 1, 1)) != "00", F.lit(BAD_MAGIC))
        .when(F.col("_known_id").isNull(), F.lit(UNKNOWN_SCHEMA))
        .when(~F.coalesce(body_ok, F.lit(False)), F.lit(BAD_BODY))
    )
    return joined.withColumn("reason", reason).drop("_known_id", "_known_subject")


def schema_fields(registry_rows: Sequence[Mapping]) -> dict[int, list[str]]:
    """Field names of the row images declared by each schema id (from ``schema_json``)."""
    out = {}
    for row in registry_rows:
        doc = json.loads(row["schema_json"])
        out[int(row["schema_id"])] = list(doc["properties"]["after"]["fields"])
    return out


def decode_frames(
    checked: DataFrame,
    fields_by_schema: Mapping[int, Sequence[str]],
    row_schema: T.StructType,
    offset_col: str = "frame_offset",
) -> DataFrame:
    """Expand valid frames into signed changes: image fields, ``schema_id``, ``_op``, ``_seq``.

    ``_seq`` is ``2 * offset`` (plus one for ``+U``).  A field is read only for
    frames whose schema declares it.
    """
    valid = checked.where(F.col("reason").isNull())

    def image(side: str) -> Column:
        cols = []
        for f in row_schema.fields:
            ids = [sid for sid, names in fields_by_schema.items() if f.name in names]
            value = F.try_variant_get("_env", f"$.{side}.{f.name}", f.dataType.simpleString())
            cols.append(F.when(F.col("_schema_id").isin(*ids), value).alias(f.name) if ids else
                        F.lit(None).cast(f.dataType).alias(f.name))
        return F.struct(*cols)

    env = valid.select(
        F.col(offset_col), F.col("_schema_id").cast("int").alias("schema_id"),
        F.try_variant_get("_env", "$.op", "string").alias("op"),
        image("before").alias("before"), image("after").alias("after"),
    )
    changes = cl.expand_envelope(env, [f.name for f in row_schema.fields], seq=F.col(offset_col) * 2,
                                 keep=("schema_id",))
    return changes.select(*[f.name for f in row_schema.fields], "schema_id", "_op", "_seq")
