"""User logic over keyed, ordered rows and over event-time windows.

* ``keyed_process``: a user ``StatefulProcessor`` (value, list and map state, timers)
  run with ``transformWithState`` over a keyed stream.
* ``running_aggregate``: a user fold ``zero/add/result/merge`` emitted with every row.
  It runs as a two-level scan: splits of a key fold independently, the per-split
  accumulators are merged in order, and each split folds again from what the earlier
  splits carry.  ``merge`` is what makes splitting a hot key possible.
* ``window_apply``: a user function over all rows of each tumbling event-time window.

Python runs here only because the logic is the user's; rows move in Arrow batches.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from streamtables import session
from streamtables.operators.ordered import OrderedScan
from streamtables.operators.windows import window_start_ms

session.ship_with_tasks(__name__)


def map_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    fn: Callable[[pd.DataFrame], Any],
    schema: T.StructType,
    partitioned: bool = False,
) -> DataFrame:
    """Apply ``fn`` to each group's rows (sorted by ``order``), streaming through partitions.

    Rows are hash-partitioned by ``group`` (skipped when ``partitioned`` says the input
    already is) and sorted; each task then walks its Arrow batches once, holding only
    the current group, so many small groups cost one Python call each without
    per-group serialisation.  ``fn`` returns a DataFrame, one row as a dict, or a
    list of such dicts.
    """
    group, order = list(group), list(order)
    names = schema.fieldNames()

    def flush(out: list) -> pd.DataFrame:
        frames = [o for o in out if isinstance(o, pd.DataFrame)]
        records = [r for o in out if not isinstance(o, pd.DataFrame) for r in ([o] if isinstance(o, dict) else o)]
        if records:
            frames.append(pd.DataFrame.from_records(records, columns=names))
        return pd.concat(frames, ignore_index=True)[names] if len(frames) > 1 else frames[0][names]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces: list[pd.DataFrame] = []
        current = None
        out: list = []
        for pdf in batches:
            if not len(pdf):
                continue
            keys = pdf[group].astype(object).where(pdf[group].notna(), None)
            ident = list(map(tuple, keys.to_numpy()))
            bounds = [0] + [i for i in range(1, len(ident)) if ident[i] != ident[i - 1]] + [len(ident)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                rows, key = pdf.iloc[a:b], ident[a]
                if pieces and key == current:
                    pieces.append(rows)
                    continue
                if pieces:
                    out.append(fn(pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)))
                pieces, current = [rows], key
            if len(out) >= 256:
                yield flush(out)
                out = []
        if pieces:
            out.append(fn(pieces[0] if len(pieces) == 1 else pd.concat(pieces, ignore_index=True)))
        if out:
            yield flush(out)

    parts = df if partitioned else df.repartition(*[F.col(g) for g in group])
    return parts.sortWithinPartitions(*group, *order).mapInPandas(run, schema)


def keyed_process(
    df: DataFrame,
    keys: Sequence[str],
    processor: StatefulProcessor,
    output_schema: T.StructType | str,
    time_mode: str = "None",
    output_mode: str = "Append",
    event_time: str | None = None,
    delay: str | None = None,
) -> DataFrame:
    """Run ``processor`` per key; it takes and returns rows.  With ``event_time`` and ``delay`` a
    watermark is set, so event-time timers fire as the watermark passes them."""
    if event_time and delay:
        df = df.withWatermark(event_time, delay)
    return df.groupBy(*keys).transformWithState(processor, output_schema, output_mode, time_mode)


@dataclass(frozen=True)
class Fold:
    """A user fold: ``zero()`` -> acc, ``add(acc, row)`` -> acc, ``result(acc)`` -> value,
    ``merge(a, b)`` -> acc of the rows of ``a`` followed by those of ``b``."""

    zero: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    result: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any]


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fold: Fold,
    out: str,
    out_type: T.DataType,
    order_num=None,
    rows_per_split: int | None = None,
) -> DataFrame:
    """Every row with ``out`` = ``fold.result`` of the fold over the key's rows up to it."""
    keys, order = list(keys), list(order)
    scan = OrderedScan(df, keys, order, order_num, rows_per_split)
    rows = scan.df
    cols = [c for c in df.columns]
    group = [*keys, "_split"]

    def records(pdf: pd.DataFrame) -> Iterator[dict]:
        arrays = [pdf[c].tolist() for c in cols]
        for values in zip(*arrays):
            yield dict(zip(cols, values))

    def summarize(pdf: pd.DataFrame) -> dict:
        acc = fold.zero()
        for rec in records(pdf):
            acc = fold.add(acc, rec)
        first = pdf.iloc[0]
        return {**{k: first[k] for k in group}, "_acc": pickle.dumps(acc)}

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        blob = pdf["_carry"].iloc[0]
        acc = pickle.loads(blob) if blob is not None else fold.zero()
        results = []
        for rec in records(pdf):
            acc = fold.add(acc, rec)
            results.append(fold.result(acc))
        return pdf[cols].assign(**{out: results})

    out_schema = T.StructType(df.schema.fields + [T.StructField(out, out_type)])
    if not scan.has_hot:
        # No key needs splitting: one pass per key, in order, from the fold's zero.
        return map_groups(rows.withColumn("_carry", F.lit(None).cast("binary")), group, order, finish, out_schema,
                          partitioned=True)

    key_fields = [f for f in rows.schema.fields if f.name in group]
    summary_schema = T.StructType(key_fields + [T.StructField("_acc", T.BinaryType())])
    summaries = map_groups(rows.where(F.col("_hot")), group, order, summarize, summary_schema, partitioned=True)

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_split")
        acc, carried = None, []
        for blob in pdf["_acc"]:
            carried.append(pickle.dumps(acc) if acc is not None else None)
            part = pickle.loads(blob)
            acc = part if acc is None else fold.merge(acc, part)
        return pdf.assign(_carry=carried).drop(columns=["_acc"])

    carry_schema = T.StructType(key_fields + [T.StructField("_carry", T.BinaryType())])
    carries = summaries.groupBy(*keys).applyInPandas(carry, carry_schema) if keys else \
        summaries.groupBy(F.lit(0).alias("_all")).applyInPandas(carry, carry_schema)
    renamed = [(k, f"_ck{i}") for i, k in enumerate(group)]
    table = carries.select(*[F.col(k).alias(r) for k, r in renamed], "_carry")
    cond = None
    for k, r in renamed:
        c = rows[k].eqNullSafe(table[r])
        cond = c if cond is None else cond & c
    # One row per split of a hot key: bounded by the input size over rows_per_split.
    joined = rows.join(F.broadcast(table), cond, "left").drop(*[r for _, r in renamed])

    # The broadcast join keeps the scan's partitioning by (keys, split).
    return map_groups(joined, group, order, finish, out_schema, partitioned=True)


def window_apply(
    df: DataFrame,
    time_ms: str,
    size_ms: int,
    fn: Callable[[int, pd.DataFrame], pd.DataFrame],
    output_schema: T.StructType,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``fn(window_start_ms, rows)`` over all rows of each (key, tumbling window); what it
    returns (a DataFrame, a dict for one row, or a list of dicts) is the output."""
    tagged = df.where(F.col(time_ms).isNotNull()).withColumn("_window_ms", window_start_ms(time_ms, size_ms))

    def apply(pdf: pd.DataFrame):
        return fn(int(pdf["_window_ms"].iat[0]), pdf)

    return map_groups(tagged, [*keys, "_window_ms"], [time_ms], apply, output_schema)


def sql_over(spark, query: str, **views: DataFrame) -> DataFrame:
    """Register each DataFrame (batch or streaming) as a temporary view and run ``query``."""
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(query)
