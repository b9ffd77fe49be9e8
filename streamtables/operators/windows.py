"""Event-time windows over epoch-millisecond times: tumbling totals, a never-reset
running total per window, hopping-window counts by pane sweep, and a late-data audit.

Window starts are computed with integer arithmetic (``ms - pmod(ms, size)``), which
stays inside whole-stage code generation and needs no per-row window expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordered import OrderedScan, running_aggregates

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def with_event_time(df: DataFrame, ms_col: str, delay: str, out: str = "event_time") -> DataFrame:
    """Add ``out`` (a timestamp from epoch milliseconds) and a watermark ``delay`` behind it."""
    return df.withColumn(out, F.timestamp_millis(F.col(ms_col))).withWatermark(out, delay)


def window_start_ms(ms: str | Column, size_ms: int) -> Column:
    """Start of the tumbling window ``[m, m + size)`` (aligned to the epoch) holding ``ms``."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return c - F.pmod(c, F.lit(size_ms))


def minute_label(ms: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of an epoch-millisecond time in the session zone (UTC)."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_format(F.timestamp_millis(c), "yyyy-MM-dd HH:mm")


def tumbling_totals(
    changes: DataFrame,
    time_ms: str,
    size_ms: int,
    amount: str | Column,
    keys: Sequence[str] = (),
    weight_col: str = "_w",
) -> DataFrame:
    """Signed sum and change count per (keys, tumbling window): ``window_ms``, ``net``, ``changes``.

    Partial aggregation runs before the shuffle, so only one row per window and key
    per task crosses the network.  A change without an event time belongs to no
    window and is left out.
    """
    amt = F.col(amount) if isinstance(amount, str) else amount
    return (
        changes.where(F.col(time_ms).isNotNull())
        .withColumn("window_ms", window_start_ms(time_ms, size_ms))
        .groupBy(*keys, "window_ms")
        .agg(F.sum(amt * F.col(weight_col)).alias("net"), F.count(F.lit(1)).alias("changes"))
    )


def cumulative_window_total(
    changes: DataFrame,
    time_ms: str,
    amount: str | Column,
    size_ms: int = MINUTE_MS,
    weight_col: str = "_w",
    windows_per_split: int = 1440,
) -> DataFrame:
    """One row per non-empty window: ``timeline`` (window end, minute text) and ``t_money``,
    the signed total of all changes in windows ending at or before it, never reset.

    The running total runs over the per-window table (one row per window, not per
    change) as a two-level scan with ``windows_per_split`` windows per split (a day of
    minutes by default), so even a long history is not held by one task.
    """
    per_window = tumbling_totals(changes, time_ms, size_ms, amount, weight_col=weight_col)
    # A split is a fixed range of windows, so no pass is needed to size it.
    total = running_aggregates(per_window, [], ["window_ms"], {"t_money": ("sum", "net")},
                               split_width=float(size_ms) * windows_per_split)
    return total.select(
        minute_label(F.col("window_ms") + F.lit(size_ms)).alias("timeline"),
        F.col("t_money").cast("decimal(30,2)").alias("t_money"),
    )


def hop_counts(
    df: DataFrame,
    ts_seconds: str | Column,
    size_s: int,
    slide_s: int,
    panes_per_split: int = 1 << 20,
) -> DataFrame:
    """Row counts of hopping windows ``[s, s + size)`` for every ``s`` multiple of ``slide``.

    Instead of copying each row into its ``size / slide`` windows, rows are counted
    per slide-sized pane; each pane adds its count at the first window covering it
    and removes it after the last; a prefix sum of those deltas gives the count of
    every stretch of windows, which is expanded only for stretches with rows.
    Output: ``start_s`` (window start, epoch seconds) and ``cnt``.
    """
    if size_s % slide_s:
        raise ValueError("size must be a multiple of slide")
    t = F.col(ts_seconds) if isinstance(ts_seconds, str) else ts_seconds
    panes = df.select(F.floor(t / F.lit(slide_s)).cast("long").alias("pane")).groupBy("pane").agg(F.count(F.lit(1)).alias("cnt"))
    return hop_totals(panes, size_s // slide_s, "cnt", panes_per_split=panes_per_split).select(
        (F.col("window") * F.lit(slide_s)).alias("start_s"), "cnt")


def hop_totals(panes: DataFrame, per: int, count: str, sums: Sequence[str] = (), panes_per_split: int = 1 << 20) -> DataFrame:
    """Totals of every window of ``per`` panes that holds a row, from totals per pane.

    ``panes`` has the number ``pane``, its rows in ``count`` and further ``sums``.  ``window`` is
    the number of a window's first pane.
    """
    values = [count, *sums]
    deltas = panes.select(F.inline(F.array(
        F.struct((F.col("pane") - F.lit(per - 1)).alias("pos"), *(F.col(v) for v in values)),
        F.struct((F.col("pane") + F.lit(1)).alias("pos"), *((-F.col(v)).alias(v) for v in values)),
    ))).groupBy("pos").agg(*(F.sum(v).alias(v) for v in values))
    # Each value of ``deltas`` is replaced by its running total.
    level = running_aggregates(deltas, [], ["pos"], {f"_{v}": ("sum", v) for v in values}, split_width=panes_per_split)
    stretches = previous_next(level.select("pos", *(F.col(f"_{v}").alias(v) for v in values)), panes_per_split).where(F.col(count) > 0)
    return stretches.select(F.explode(F.sequence(F.col("pos"), F.col("next_pos") - F.lit(1))).alias("window"), *values)


def previous_next(level: DataFrame, panes_per_split: int) -> DataFrame:
    """Attach ``next_pos``: the position of the following delta in ``pos`` order.

    A stretch with a positive level always ends at a later delta, so only stretches
    whose end lies in a later split need the carried value; it is found from the
    first position of each split with a reverse two-level scan.  Positions are
    distinct integers, so a split of ``panes_per_split`` positions is bounded.
    """
    scan = OrderedScan(level, [], ["pos"], split_width=panes_per_split)
    local = scan.df.withColumn("_l_next", F.lead("pos").over(scan.local))
    summary = {"_s_first": F.min("pos")}
    carry = {"_c_next": lambda w: F.lead("_s_first").over(w)}
    joined = scan.with_carry(local, summary, carry)
    out = joined.withColumn("next_pos", F.coalesce(F.col("_l_next"), F.col("_c_next"))).drop("_l_next", "_c_next")
    return scan.finish(out)


def with_watermark_before(
    messages: DataFrame,
    offset_col: str,
    change_times: Column,
    delay_ms: int,
    rows_per_split: int | None = None,
) -> DataFrame:
    """Attach ``watermark``: the greatest event time among all earlier messages minus ``delay``.

    ``change_times`` is an array of the event times of a message's changes.  The
    prefix maximum over strictly earlier offsets is a two-level scan; it is null
    before the first message.
    """
    with_max = messages.withColumn("_msg_max_t", F.array_max(change_times))
    prior = running_aggregates(with_max, [], [offset_col], {"_prior_max": ("max", "_msg_max_t")},
                               rows_per_split=rows_per_split, exclusive=True)
    return prior.withColumn("watermark", F.col("_prior_max") - F.lit(delay_ms)).drop("_msg_max_t", "_prior_max")


def is_late(t_ms: Column, watermark: Column, size_ms: int) -> Column:
    """A change is late when the end of its window, minus 1 ms, is at or below the watermark."""
    return (window_start_ms(t_ms, size_ms) + F.lit(size_ms) - F.lit(1)) <= watermark
