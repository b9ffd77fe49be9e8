"""The packed record layout ``(f1 string, f2 int, f3 bigint)`` as bytes:

a big-endian signed 32-bit byte count of ``f1``'s UTF-8 text, the text, then ``f2`` as
a big-endian signed 32-bit integer and ``f3`` as a big-endian signed 64-bit integer.

Both directions are plain Spark expressions over ``hex``/``unhex``/``conv``, so
packing and unpacking run in generated code with no Python on the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rejection reasons of ``unpack_reason``, in the order they are checked.
EMPTY, NEGATIVE_LENGTH, TRUNCATED, BAD_TEXT = "empty", "negative_length", "truncated", "bad_text"


def _be_hex(value: Column, width_bytes: int) -> Column:
    """Two's-complement big-endian hex of an integer, ``width_bytes`` long."""
    return F.substring(F.lpad(F.hex(value.cast("long")), 16, "0"), 17 - 2 * width_bytes, 2 * width_bytes)


def pack_record(f1: Column, f2: Column, f3: Column) -> Column:
    """Pack a record; null text packs as empty text and null numbers as 0."""
    text = F.encode(F.coalesce(f1, F.lit("")), "UTF-8")
    return F.concat(
        F.unhex(_be_hex(F.octet_length(text), 4)),
        text,
        F.unhex(_be_hex(F.coalesce(f2, F.lit(0)), 4)),
        F.unhex(_be_hex(F.coalesce(f3, F.lit(0)), 8)),
    )


def _int32_at(payload: Column, pos: Column) -> Column:
    unsigned = F.conv(F.hex(F.substring(payload, pos, F.lit(4))), 16, 10).cast("long")
    return F.when(unsigned >= 2**31, unsigned - F.lit(2**32)).otherwise(unsigned)


def _int64_at(payload: Column, pos: Column) -> Column:
    return F.conv(F.hex(F.substring(payload, pos, F.lit(8))), 16, -10).cast("long")


def text_length(payload: Column) -> Column:
    return F.when(F.octet_length(payload) >= 4, _int32_at(payload, F.lit(1)))


def unpack_reason(payload: Column) -> Column:
    """Why ``payload`` cannot be unpacked, or null.  Bytes after the record are ignored."""
    n = text_length(payload)
    size = F.octet_length(payload)
    text = F.substring(payload, F.lit(5), F.greatest(n, F.lit(0)).cast("int"))
    return (
        F.when(payload.isNull() | (size == 0), F.lit(EMPTY))
        .when(n < 0, F.lit(NEGATIVE_LENGTH))
        .when(n.isNull() | (size < n + F.lit(16)), F.lit(TRUNCATED))
        .when(~F.is_valid_utf8(text.cast("string")), F.lit(BAD_TEXT))
    )


def unpack_fields(payload: Column) -> tuple[Column, Column, Column]:
    """``(f1, f2, f3)`` of a payload whose ``unpack_reason`` is null."""
    n = text_length(payload)
    f1 = F.substring(payload, F.lit(5), n.cast("int")).cast("string")
    f2 = _int32_at(payload, (n + F.lit(5)).cast("int")).cast("int")
    f3 = _int64_at(payload, (n + F.lit(9)).cast("int"))
    return f1, f2, f3
