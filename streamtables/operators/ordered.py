"""Ordered per-key computations (running totals, extremes, previous row, last N values).

A keyed, ordered computation is a window ``partitionBy(keys).orderBy(order)``.  Done
naively, every row of a key goes to one task, and with no keys the whole table does.
Here each such group is cut into *splits*, ranges of the order column holding about
``rows_per_split`` rows, and the scan runs in two levels:

1. every split computes its local running values with an ordinary window;
2. a small table of per-split summaries (one row per split) is scanned per key to
   get what all earlier splits contribute (the *carry*), broadcast back, and
   combined with the local values.

Keys with at most ``rows_per_split`` rows keep a single split, so for them the plan
is the plain window.  Hot keys are found with one exact count per key when the scan
is built; their table (at most one row per ``rows_per_split`` input rows) is read on
the driver, and when it is empty the plan has no carry step at all.  The summary
table has at most two rows per ``rows_per_split`` input rows of hot keys, which
bounds what is broadcast.  Copies of a row (equal in
every order column) are dropped inside the same partitioning, without a shuffle of
their own.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Rows per split when a caller gives none (read when a scan is built).
DEFAULT_ROWS_PER_SPLIT = 2_000_000

_UNBOUNDED = Window.unboundedPreceding


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    conds = [left[a].eqNullSafe(right[b]) for a, b in pairs]
    return reduce(lambda x, y: x & y, conds)


def _split_at(cuts: Column, n_cuts: int) -> Column:
    """The split of a row: how many of the sorted cut points its order value has passed.

    They are searched in halves, so a row takes ``log2(n_cuts)`` comparisons.
    """
    steps = F.array(*(F.lit(1 << k) for k in range(n_cuts.bit_length() - 1, -1, -1)))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.try_element_at(cuts, at + step) < F.col("_ord"), at + step).otherwise(at))
    return found.cast("long")


class OrderedScan:
    """Rows of ``df`` cut into per-key order splits, ready for two-level scans.

    ``order`` lists the sort columns (unique within a key once copies are dropped);
    ``order_num`` is a numeric expression increasing with the first of them, used to
    cut splits.  With ``drop_copies`` set, rows equal in all order columns count once.

    Without keys, ``split_width`` cuts splits at fixed ranges of ``order_num`` instead
    of measuring the input first; use it when a range provably holds few rows (for
    example a day of one-minute windows), which saves a pass over the input.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        order_num: Column | None = None,
        rows_per_split: int | None = None,
        drop_copies: bool = False,
        split_width: float | None = None,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        rows_per_split = rows_per_split or DEFAULT_ROWS_PER_SPLIT
        num = order_num if order_num is not None else F.col(self.order[0])
        df = df.withColumn("_ord", num.cast("double"))
        self.has_hot = True
        if not self.keys and split_width:
            split = F.coalesce(F.floor(F.col("_ord") / F.lit(float(split_width))).cast("long"), F.lit(0).cast("long"))
            df = df.withColumn("_split", split).withColumn("_hot", F.lit(True))
        elif not self.keys:
            df = self._global_splits(df, rows_per_split)
        else:
            df = self._keyed_splits(df, rows_per_split)
        df = df.repartition(*[F.col(k) for k in self.keys], F.col("_split"))
        self.local: WindowSpec = Window.partitionBy(*self.keys, "_split").orderBy(*self.order)
        self.running: WindowSpec = self.local.rowsBetween(_UNBOUNDED, Window.currentRow)
        if drop_copies:
            same = reduce(lambda a, b: a & b, [F.lag(c).over(self.local).eqNullSafe(F.col(c)) for c in self.order])
            df = df.withColumn("_copy", F.coalesce(same, F.lit(False))).where(~F.col("_copy")).drop("_copy")
        self.df = df

    def _global_splits(self, df: DataFrame, rows_per_split: int) -> DataFrame:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.min("_ord").alias("lo"), F.max("_ord").alias("hi")).first()
        n, lo, hi = stats["n"], stats["lo"], stats["hi"]
        if not n or n <= rows_per_split or lo is None or hi == lo:
            self.has_hot = False
            return df.withColumn("_split", F.lit(0).cast("long")).withColumn("_hot", F.lit(False))
        self.has_hot = True
        parts = math.ceil(n / rows_per_split)
        cuts = df.approxQuantile("_ord", [k / parts for k in range(1, parts)], 0.25 / parts)
        cuts = sorted(set(cuts))
        # As text the cuts are one node of the plan, however many there are.
        split = _split_at(F.from_json(F.lit(json.dumps(cuts)), "array<double>"), len(cuts))
        return df.withColumn("_split", split).withColumn("_hot", F.lit(True))

    def _keyed_splits(self, df: DataFrame, rows_per_split: int) -> DataFrame:
        renamed = [(k, f"_sk{i}") for i, k in enumerate(self.keys)]
        stats = (
            df.groupBy(*self.keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.min("_ord").alias("_lo"), F.max("_ord").alias("_hi"))
            .where((F.col("_n") > rows_per_split) & (F.col("_hi") > F.col("_lo")))
            .select(*[F.col(k).alias(r) for k, r in renamed], F.ceil(F.col("_n") / F.lit(rows_per_split)).alias("_parts"))
        )
        # Hot keys have more than rows_per_split rows, so there are at most
        # (input rows / rows_per_split) of them: a bounded table, read on the driver.
        hot_rows = stats.collect()
        if not hot_rows:
            self.has_hot = False
            return df.withColumn("_hot", F.lit(False)).withColumn("_split", F.lit(0).cast("long"))
        self.has_hot = True
        hot = df.sparkSession.createDataFrame(hot_rows, stats.schema)
        # Cuts stand at quantiles, so far outliers don't empty the other splits.  All keys get
        # those of the largest one, of which smaller keys keep every second, third, ...
        parts = max(r["_parts"] for r in hot_rows)
        quantiles = F.percentile_approx("_ord", [k / parts for k in range(1, parts)], 4 * parts)
        step = F.greatest(F.floor(F.lit(parts) / F.first("_parts")), F.lit(1))
        cut_rows = (
            df.join(F.broadcast(hot), _null_safe_on(df, hot, renamed))
            .groupBy(*[r for _, r in renamed]).agg(quantiles.alias("_all"), step.alias("_step"))
            .select(*[r for _, r in renamed], F.expr("array_distinct(filter(_all, (c, i) -> (i + 1) % _step = 0))").alias("_cuts"))
        )
        cuts = df.sparkSession.createDataFrame(cut_rows.collect(), cut_rows.schema)
        joined = df.join(F.broadcast(cuts), _null_safe_on(df, cuts, renamed), "left")
        return (
            joined.withColumn("_hot", F.col("_cuts").isNotNull())
            .withColumn("_split", F.when(F.col("_hot"), _split_at(F.col("_cuts"), parts)).otherwise(F.lit(0).cast("long")))
            .drop(*[r for _, r in renamed], "_cuts")
        )

    def with_carry(
        self,
        df: DataFrame,
        summary: Mapping[str, Column],
        carry: Mapping[str, Callable[[WindowSpec], Column]],
    ) -> DataFrame:
        """Join to ``df`` what earlier splits of the same key contribute.

        ``summary`` aggregates each split's rows; ``carry`` builds each carry column
        from a window over the per-key summary table ordered by split.  Rows of keys
        with a single split get nulls.
        """
        if not self.has_hot:
            return df.select("*", *[F.lit(None).alias(n) for n in carry])
        hot = df.where(F.col("_hot"))
        table = hot.groupBy(*self.keys, "_split").agg(*[c.alias(n) for n, c in summary.items()])
        w = Window.partitionBy(*self.keys).orderBy("_split")
        renamed = [(k, f"_ck{i}") for i, k in enumerate(self.keys)] + [("_split", "_csplit")]
        table = table.select(
            *[F.col(k).alias(r) for k, r in renamed],
            *[fn(w).alias(n) for n, fn in carry.items()],
        )
        joined = df.join(F.broadcast(table), _null_safe_on(df, table, renamed), "left")
        return joined.drop(*[r for _, r in renamed])

    def finish(self, df: DataFrame) -> DataFrame:
        return df.drop("_ord", "_split", "_hot")


_COMBINE = {
    "sum": (F.sum, F.sum, lambda carry, local: F.coalesce(carry, F.lit(0)) + local),
    "count": (F.count, F.sum, lambda carry, local: F.coalesce(carry, F.lit(0)) + local),
    "max": (F.max, F.max, lambda carry, local: F.greatest(carry, local)),
    "min": (F.min, F.min, lambda carry, local: F.least(carry, local)),
}


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, tuple[str, str | Column]],
    order_num: Column | None = None,
    drop_copies: bool = False,
    rows_per_split: int | None = None,
    exclusive: bool = False,
    split_width: float | None = None,
) -> DataFrame:
    """Running ``sum``/``count``/``max``/``min`` per key in order, one output column each.

    ``aggs`` maps an output name to ``(kind, column)``.  ``count`` counts non-null
    values (use ``F.lit(1)`` to count rows); ``sum`` of only nulls so far is null.
    With ``exclusive`` the row itself is left out (values over strictly earlier rows).
    """
    scan = OrderedScan(df, keys, order, order_num, rows_per_split, drop_copies, split_width)
    out = add_running(scan, scan.df, aggs, exclusive)
    return scan.finish(out)


def add_running(scan: OrderedScan, df: DataFrame, aggs: Mapping[str, tuple[str, str | Column]],
                exclusive: bool = False) -> DataFrame:
    """Running aggregates over an existing scan's splits (no new shuffle)."""
    cols = {name: (kind, F.col(c) if isinstance(c, str) else c) for name, (kind, c) in aggs.items()}
    frame = scan.local.rowsBetween(_UNBOUNDED, -1) if exclusive else scan.running
    local = df.select("*", *[_COMBINE[kind][0](c).over(frame).alias(f"_l_{n}") for n, (kind, c) in cols.items()])
    summary = {f"_s_{n}": _COMBINE[kind][0](c) for n, (kind, c) in cols.items()}
    carry = {
        f"_c_{n}": (lambda w, n=n, kind=kind: _COMBINE[kind][1](f"_s_{n}").over(w.rowsBetween(_UNBOUNDED, -1)))
        for n, (kind, _) in cols.items()
    }
    joined = scan.with_carry(local, summary, carry)
    return joined.select(
        *[c for c in local.columns if not c.startswith("_l_")],
        *[_combine_total(kind, n) for n, (kind, _) in cols.items()],
    )


def add_previous(scan: OrderedScan, df: DataFrame, columns: Mapping[str, str], flag: str | None = None) -> DataFrame:
    """Values of the preceding row over an existing scan's splits (no new shuffle)."""
    packed = F.struct(*[F.col(c).alias(o) for o, c in columns.items()])
    local = df.select("*", F.lag(packed).over(scan.local).alias("_l_prev"),
                      (F.row_number().over(scan.local) == 1).alias("_l_first"))
    summary = {"_s_last": F.max_by(packed, F.struct(*scan.order))}
    carry = {"_c_prev": lambda w: F.lag("_s_last").over(w)}
    joined = scan.with_carry(local, summary, carry)
    prev = F.when(F.col("_l_first"), F.col("_c_prev")).otherwise(F.col("_l_prev"))
    return joined.select(
        *[c for c in local.columns if c not in ("_l_prev", "_l_first")],
        *[prev[o].alias(o) for o in columns],
        *([prev.isNotNull().alias(flag)] if flag else []),
    )


def _combine_total(kind: str, n: str) -> Column:
    local, carry = F.col(f"_l_{n}"), F.col(f"_c_{n}")
    if kind == "sum":
        value = F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    else:
        value = _COMBINE[kind][2](carry, local)
    return value.alias(n)


def previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    order_num: Column | None = None,
    drop_copies: bool = False,
    rows_per_split: int | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Values of the preceding row of the same key: ``columns`` maps output name -> source column.

    With ``flag`` set, a boolean column of that name tells whether a preceding row exists.
    """
    scan = OrderedScan(df, keys, order, order_num, rows_per_split, drop_copies)
    out = add_previous(scan, scan.df, columns, flag)
    return scan.finish(out)


def last_n_values(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    n: int,
    out: str,
    order_num: Column | None = None,
    drop_copies: bool = False,
    rows_per_split: int | None = None,
) -> DataFrame:
    """The values of the last ``n`` rows of the key up to and including each row, oldest first
    (null values are left out of the list).

    Earlier splits contribute their last ``n - 1`` values at most, so the carry stays
    bounded however long the key's history is.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    scan = OrderedScan(df, keys, order, order_num, rows_per_split, drop_copies)
    frame = scan.local.rowsBetween(-(n - 1), Window.currentRow)
    desc = Window.partitionBy(*scan.keys, "_split").orderBy(*[F.col(c).desc() for c in order])
    # Lists hold one struct per row (kept even when the value is null), so slicing
    # counts rows; null values are dropped only at the end.
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(column).alias("_v"))
    local = scan.df.select(
        "*",
        F.collect_list(entry).over(frame).alias("_l_list"),
        F.row_number().over(desc).alias("_l_from_end"),
    )
    tail = F.when(F.col("_l_from_end") < n, entry)
    summary = {"_s_tail": F.array_sort(F.collect_list(tail))}
    carry = {"_c_tail": lambda w: F.flatten(F.collect_list("_s_tail").over(w.rowsBetween(-(n - 1), -1)))}
    if n > 1:
        joined = scan.with_carry(local, summary, carry)
    else:
        joined = local.withColumn("_c_tail", F.lit(None).cast(local.schema["_l_list"].dataType))
    empty = F.array().cast(joined.schema["_l_list"].dataType)
    both = F.concat(F.coalesce(F.col("_c_tail"), empty), F.col("_l_list"))
    last = F.slice(both, F.greatest(F.size(both) - F.lit(n - 1), F.lit(1)), n)
    values = F.transform(F.filter(last, lambda e: e["_v"].isNotNull()), lambda e: e["_v"])
    result = joined.select(*[c for c in local.columns if c not in ("_l_list", "_l_from_end")], values.alias(out))
    return scan.finish(result)


def running_map_entry(
    df: DataFrame,
    keys: Sequence[str],
    map_key: str,
    order: Sequence[str],
    column: str,
    out: str,
    count_out: str | None = None,
    **scan_options,
) -> DataFrame:
    """Per (key, map_key), the running sum of ``column`` emitted with each row: the
    changed entry of a per-key map of totals (null values add nothing; 0 before any)."""
    aggs = {out: ("sum", column)}
    if count_out:
        aggs[count_out] = ("count", F.lit(1))
    result = running_aggregates(df, [*keys, map_key], order, aggs, **scan_options)
    return result.withColumn(out, F.coalesce(F.col(out), F.lit(0)))


def pairwise_winner(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    by: str,
    columns: Sequence[str],
    prefix: str = "winner_",
    **scan_options,
) -> DataFrame:
    """For each row, the greater of it and the row just before it by ``by`` (not a running
    maximum).  Ties and nulls go to the earlier row; the first row wins by itself."""
    prev = previous_values(df, keys, order, {f"_p_{c}": c for c in columns}, flag="_has_prev", **scan_options)
    self_wins = ~F.col("_has_prev") | (
        F.col(by).isNotNull() & (F.col(f"_p_{by}").isNull() | (F.col(by) > F.col(f"_p_{by}"))))
    return prev.select(
        *[c for c in prev.columns if not c.startswith("_p_") and c != "_has_prev"],
        *[F.when(self_wins, F.col(c)).otherwise(F.col(f"_p_{c}")).alias(prefix + c) for c in columns],
    )
