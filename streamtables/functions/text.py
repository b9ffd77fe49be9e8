"""Text forms of times and rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms_to_second(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp truncated down to the whole second."""
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)).cast("long"))


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.f`` with the milliseconds' trailing zeros removed, one digit kept."""
    return F.regexp_replace(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS"), "0{1,2}$", "")


def to_millis_precision(ts: Column) -> Column:
    """Drop sub-millisecond digits of a timestamp."""
    return F.date_trunc("MILLISECOND", ts)


def row_to_json(*cols: Column) -> Column:
    """A JSON object of the given columns in order; null fields are left out."""
    return F.to_json(F.struct(*cols))


_SPECIAL_DELIMITED = {",": r'[,"\r\n]|^[ \t]|[ \t]$', "\t": "[\t\"\r\n]|^[ ]|[ ]$"}


def delimited_field(value: Column, sep: str) -> Column:
    """One field of a delimited line: quoted (inner quotes doubled) when it holds the
    separator, a quote, a line break or leading/trailing blanks; empty when null."""
    text = value.cast("string")
    needs_quotes = text.rlike(_SPECIAL_DELIMITED.get(sep, f'[{sep}"\\r\\n]|^[ \\t]|[ \\t]$'))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def delimited_line(cols: list[Column], sep: str) -> Column:
    return F.concat_ws(sep, *[delimited_field(c, sep) for c in cols])


def format_label(pattern: str, *cols: Column) -> Column:
    """``printf``-style text from columns, e.g. ``format_label("%08d", id)`` or ``("name%d", i)``."""
    return F.format_string(pattern, *cols)


def money_from_cents(cents: Column, base: str = "0") -> Column:
    """``base + cents / 100`` as a decimal rounded half up to two places."""
    return F.round(F.lit(base).cast("decimal(20,2)") + cents.cast("decimal(20,0)") / F.lit(100), 2).cast(
        "decimal(20,2)")
