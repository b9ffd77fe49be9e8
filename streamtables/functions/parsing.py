"""Strict parsing of text: integers with a reason for every rejected value, and whole JSON values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

#: Rejection reasons, in the order they are checked.
MISSING, EMPTY, NOT_INTEGER, OUT_OF_RANGE = "missing", "empty", "not_integer", "out_of_range"


def trim_blanks(raw: Column) -> Column:
    """Remove leading and trailing spaces and tabs (nothing else)."""
    return F.btrim(raw, F.lit(" \t"))


def int32_reason(raw: Column) -> Column:
    """Why ``raw`` is not a base-10 32-bit integer (optional minus, ASCII digits), or null."""
    s = trim_blanks(raw)
    digits = F.regexp_extract(s, r"\A-?0*([0-9]*)\z", 1)
    as_long = F.when(F.length(digits) <= 10, s.try_cast("long"))
    return (
        F.when(raw.isNull(), F.lit(MISSING))
        .when(s == "", F.lit(EMPTY))
        .when(~s.rlike(r"\A-?[0-9]+\z"), F.lit(NOT_INTEGER))
        .when(as_long.isNull() | (as_long < INT_MIN) | (as_long > INT_MAX), F.lit(OUT_OF_RANGE))
    )


def int32_value(raw: Column) -> Column:
    """The parsed 32-bit integer, or null when ``int32_reason`` is set."""
    return F.when(int32_reason(raw).isNull(), trim_blanks(raw).try_cast("int"))


def whole_json(text: Column) -> Column:
    """``text`` as a variant if it is one JSON value and nothing else, or null.

    Spark's parser stops after the first value.  So the text is parsed as the first item of a
    list whose second is the text's own hash: any other text before or after the value moves
    the hash or ends the list before it.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    first = lambda v: F.when(F.try_variant_get(v, "$[1]", "long") == mark, F.variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(listed), first)[0]


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further columns that are computed once for each row, however often they are used.

    Spark would otherwise repeat a costly expression in every filter and column that reads it.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))
