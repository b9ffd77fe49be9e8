"""Rising-value alerts with a per-key timer, computed over a whole table.

Per key, readings are taken in order with state ``(last, deadline)``, ``last``
starting at 0.  At each reading a deadline at or before its time fires (an alert at
the deadline) and clears; then a rise arms ``deadline = ts + interval`` unless one is
set, a drop clears it, and an equal value changes nothing.

The readings split into *runs* that are independent of each other.  A run starts at a
drop, which always leaves no deadline, or at a rise at least one interval after the rise
before it, by which time any earlier deadline has fired.  Within a run only the rises
matter: the armed times form the greedy chain "first rise, then the first rise at least
one interval after the previous arm", and an arm fires if its deadline is not after the
run's end (the start of the next run, or the latest time of the whole input for the last
one).  Runs are found with ordered scans over the same splits; each run's rise times are
folded with ``aggregate``.  They follow each other within less than an interval, so a run
is short unless a device rises without a pause.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordered import OrderedScan, add_previous, add_running


def rising_alerts(
    readings: DataFrame,
    keys: Sequence[str],
    ts: str,
    order: Sequence[str],
    value: str,
    interval_us: int,
    drop_copies: bool = True,
    rows_per_split: int | None = None,
) -> DataFrame:
    """One row per alert: ``keys``, ``armed_at`` and ``fired_at`` (timestamps)."""
    keys = list(keys)
    base = readings.select(*keys, *dict.fromkeys([ts, *order]), value)
    order_num = F.unix_micros(F.col(ts))
    # One split-scan serves all steps, so the readings are shuffled once.
    scan = OrderedScan(base, keys, order, order_num, rows_per_split, drop_copies)
    with_prev = add_previous(scan, scan.df, {"_prev": value})
    last = F.coalesce(F.col("_prev"), F.lit(0))
    flagged = with_prev.select(
        *keys, *dict.fromkeys([ts, *order]), "_ord", "_split", "_hot",
        (F.col(value) > last).alias("_rise"), (F.col(value) < last).alias("_drop"),
    )
    us = F.unix_micros(F.col(ts))
    risen = add_running(scan, flagged, {"_risen": ("max", F.when(F.col("_rise"), us))}, exclusive=True)
    starts_run = F.col("_drop") | (F.col("_rise") & (us - F.col("_risen") >= F.lit(interval_us)))
    runs = scan.finish(add_running(scan, risen, {"_run": ("count", F.when(starts_run, F.lit(1)))}))
    per_run = runs.groupBy(*keys, "_run").agg(
        F.min(us).alias("_start"),
        F.sort_array(F.collect_list(F.when(F.col("_rise"), us))).alias("_rises"),
    )
    starts = per_run.select(*[F.col(k).alias(f"_n_{k}") for k in keys],
                            (F.col("_run") - 1).alias("_n_run"), F.col("_start").alias("_end"))
    cond = [per_run[k].eqNullSafe(starts[f"_n_{k}"]) for k in keys] + [per_run["_run"] == starts["_n_run"]]
    end_of_input = readings.agg(F.max(F.unix_micros(F.col(ts)))).first()[0]
    ended = per_run.join(starts, cond, "left").select(
        *keys, "_rises", F.coalesce(F.col("_end"), F.lit(end_of_input)).alias("_end"))
    start = F.struct(F.array().cast("array<long>").alias("armed"), F.lit(None).cast("long").alias("deadline"))
    chain = F.aggregate(
        "_rises", start,
        lambda acc, t: F.when(acc["deadline"].isNull() | (t >= acc["deadline"]),
                              F.struct(F.array_append(acc["armed"], t).alias("armed"),
                                       (t + F.lit(interval_us)).alias("deadline"))).otherwise(acc),
        lambda acc: acc["armed"],
    )
    armed = ended.select(*keys, "_end", F.explode(chain).alias("_armed"))
    fired = armed.where(F.col("_armed") + F.lit(interval_us) <= F.col("_end"))
    return fired.select(
        *keys,
        F.timestamp_micros("_armed").alias("armed_at"),
        F.timestamp_micros(F.col("_armed") + F.lit(interval_us)).alias("fired_at"),
    )
