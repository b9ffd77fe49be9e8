"""Rising-value alerts and incidents of keyed readings, exact in any landing order.

Keys share state in groups, so that one read or write of the state store serves many keys.
Readings are kept per group and day (map state), each key's with what was known of it before
that day.  New readings, however late, are put into their days, and their key is replayed from
the first of these on until a later day begins as it did before.  An alert that is still pending
when the readings end is raised by an event-time timer, once the latest reading of any key has
passed its time.  Every change of what was published is sent with a weight: -1 takes a row back,
1 adds one.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from streamtables import session
from streamtables.operators.changelog import net_rows
from streamtables.operators.stateful import keyed_process
from streamtables.sources.tables import if_written
from streamtables.streaming.runner import run_available

session.ship_with_tasks(__name__)

#: ``alert`` rows have the time that armed them, ``rise`` rows the highest value and the time of the drop after it.
#: ``rise_us`` is the time that armed the first alert of the rise.
CHANGES = "key string, kind string, rise_us long, armed_us long, peak int, cleared_us long, _w int"
DAY_US = 86_400_000_000
#: How many groups the keys are dealt into.  Stored state depends on it.
GROUPS = 1024


class Rise(NamedTuple):
    """What is known of a key after a reading: the last value, when the pending alert was armed,
    when the first alert of this rise was armed, and whether one was raised."""

    last: int = 0
    armed: int | None = None
    first: int | None = None
    raised: bool = False


def follow(rise: Rise, readings: list[tuple[int, int, int]], interval_us: int) -> tuple[Rise, list[tuple]]:
    """Take readings (time, number, value) in order; returns what is known then, and the finished rows."""
    rows = []
    last, armed, first, raised = rise
    for at, _, value in readings:
        if armed is not None and armed + interval_us <= at:
            rows.append(("alert", first, armed, None, None))
            armed, raised = None, True
        if value < last:
            if raised:
                rows.append(("rise", first, None, last, at))
            armed, first, raised = None, None, False
        elif value > last and armed is None:
            armed = at
            first = at if not raised else first
        last = value
    return Rise(last, armed, first, raised), rows


class Latest(NamedTuple):
    """The last day of a key that has readings, what is known after it, and the rows sent of a rise that is still open."""

    day: int
    rise: Rise
    shown: list[tuple]


class RisingProcessor(StatefulProcessor):
    """Raises an alert when a key's values keep rising for ``interval_us`` without a drop.

    It is called for a group of keys and follows each key on its own.
    """

    def __init__(self, interval_us: int) -> None:
        self.interval_us = interval_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.days = handle.getMapState("days", "day int", "keys string")
        self.latest = handle.getListState("latest", "key string, day int, rise string, shown string")
        self.wake = handle.getValueState("wake", "ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        landed: dict[int, dict[str, array]] = {}
        for _, k, *reading in rows:
            landed.setdefault(reading[0] // DAY_US, {}).setdefault(k, array("q")).extend(reading)
        first, last = ({k: day for day in sorted(landed, reverse=back) for k in landed[day]} for back in (True, False))
        held = {d[0] for d in self.days.keys()}
        known = sorted(held | set(landed))
        latest = self._read_latest()
        rises = self._before(first, latest, sorted(held))
        end = {k: max(day, latest[k].day) if k in latest else day for k, day in last.items()}
        followed: set[str] = set()
        for day in known:
            new = landed.pop(day, {})
            followed.update(new)
            if not followed:
                continue
            stored, changes = self._read_day(day) if day in held else {}, Counter()
            for k in [k for k in followed if k in new or k in stored]:
                before, readings, made = stored.get(k, (None, [], []))
                if k not in new and day > last[k] and rises[k] == before:
                    # All later days begin, and so end, as before.
                    rises[k] = latest[k].rise
                    followed.remove(k)
                    continue
                if k in new:
                    numbers = iter(new[k])
                    readings = sorted({*readings, *zip(numbers, numbers, numbers)})
                before = rises[k]
                rises[k], rows_now = follow(before, readings, self.interval_us)
                changes.update((k, row) for row in rows_now)
                changes.subtract((k, row) for row in made)
                stored[k] = (before, readings, rows_now)
                if day == end[k]:
                    followed.remove(k)
            self.days.updateValue((day,), (json.dumps([(k, *kept) for k, kept in stored.items()]),))
            yield from _weighted(changes)
        for k, rise in rises.items():
            latest[k] = Latest(end[k], rise, latest[k].shown if k in latest else [])
        yield from self._show(latest, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.wake.clear()
        yield from self._show(self._read_latest(), timerValues.getCurrentWatermarkInMs())

    def _read_day(self, day: int) -> dict[str, tuple[Rise, list[tuple], list[tuple]]]:
        """Each key's readings of a day, with what was known before them and the rows they finished."""
        return {k: (Rise(*before), [tuple(x) for x in readings], [tuple(x) for x in made])
                for k, before, readings, made in json.loads(self.days.getValue((day,))[0])}

    def _read_latest(self) -> dict[str, Latest]:
        return {k: Latest(day, Rise(*json.loads(rise)), [tuple(x) for x in json.loads(shown)]) for k, day, rise, shown in self.latest.get()}

    def _before(self, first: dict[str, int], latest: dict[str, Latest], held: list[int]) -> dict[str, Rise]:
        """What was known of each key before the first day on which it has new readings."""
        rises = {k: latest[k].rise if k in latest else Rise() for k in first}
        late = {k for k, day in first.items() if k in latest and day <= latest[k].day}
        for day in held:
            if not late:
                break
            if any(first[k] <= day for k in late):
                stored = self._read_day(day)
                found = {k for k in late if k in stored and first[k] <= day}
                rises.update((k, stored[k][0]) for k in found)
                late -= found
        return rises

    def _show(self, latest: dict[str, Latest], watermark_ms: int) -> Iterator[Row]:
        """Send what has changed of the rises that are still open at the given time."""
        changes, wake = Counter(), None
        for k, (day, rise, shown) in latest.items():
            open_rows, due = [], None if rise.armed is None else -(-(rise.armed + self.interval_us) // 1000)
            if due is not None and due <= watermark_ms:
                open_rows.append(("alert", rise.first, rise.armed, None, None))
            elif due is not None:
                wake = due if wake is None else min(wake, due)
            if rise.raised or open_rows:
                open_rows.append(("rise", rise.first, None, rise.last, None))
            if open_rows != shown:
                changes.update((k, row) for row in open_rows)
                changes.subtract((k, row) for row in shown)
                latest[k] = Latest(day, rise, open_rows)
        self.latest.put([(k, day, json.dumps(rise), json.dumps(shown)) for k, (day, rise, shown) in latest.items()])
        self._wake_at(wake)
        yield from _weighted(changes)

    def _wake_at(self, ms: int | None) -> None:
        current = self.wake.get()[0] if self.wake.exists() else None
        if current != ms:
            if current is not None:
                self.handle.deleteTimer(current)
            if ms is None:
                self.wake.clear()
            else:
                self.handle.registerTimer(ms)
                self.wake.update((ms,))

    def close(self) -> None:
        pass


def _weighted(changes: Counter) -> Iterator[Row]:
    for (key, row), weight in changes.items():
        if weight:
            yield Row(key=key, kind=row[0], rise_us=row[1], armed_us=row[2], peak=row[3], cleared_us=row[4], _w=weight)


def run_rising(spark: SparkSession, readings: DataFrame, key: str, ts: str, number: str, value: str, work: str, interval_s: int = 10) -> None:
    """Follow all available readings; equal (time, number, value) rows of a key count once."""
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    timed = readings.withWatermark(ts, "0 seconds")
    # The watermark only drives the timers: without its column, no late reading is dropped.
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int").alias("group")
    rows = timed.select(group, F.col(key).alias("key"), F.unix_micros(ts).alias("us"), F.col(number).alias("number"), F.col(value).alias("value"))
    changes = keyed_process(rows, ["group"], RisingProcessor(interval_s * 1_000_000), CHANGES, time_mode="EventTime")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/group-changes/batch={batch_id}")

    run_available(changes.writeStream.outputMode("append").foreachBatch(publish), f"{work}/group-checkpoint")


def _published(spark: SparkSession, work: str, kind: str) -> DataFrame:
    stored = if_written(lambda: spark.read.schema(CHANGES).parquet(f"{work}/group-changes"))
    changes = spark.createDataFrame([], CHANGES) if stored is None else stored.where(F.col("kind") == kind)
    return net_rows(changes, ["key", "rise_us", "armed_us", "peak", "cleared_us"])


def alerts(spark: SparkSession, work: str, interval_s: int = 10) -> DataFrame:
    """All alerts as they stand after the runs so far: ``key``, ``armed_at`` and ``fired_at``."""
    fired = F.timestamp_micros(F.col("armed_us") + interval_s * 1_000_000)
    return _published(spark, work, "alert").select("key", F.timestamp_micros("armed_us").alias("armed_at"), fired.alias("fired_at"))


def incidents(spark: SparkSession, work: str, interval_s: int = 10) -> DataFrame:
    """One row for each rise with an alert: its first alert, their number, the highest value, and when it dropped."""
    raised = _published(spark, work, "alert").groupBy("key", "rise_us").agg(F.count(F.lit(1)).alias("alerts"))
    rises = _published(spark, work, "rise").select("key", "rise_us", "peak", "cleared_us")
    return raised.join(rises, ["key", "rise_us"]).select(
        "key", F.timestamp_micros("rise_us").alias("armed_at"), F.timestamp_micros(F.col("rise_us") + interval_s * 1_000_000).alias("fired_at"),
        "alerts", F.col("peak").alias("peak_value"), F.timestamp_micros("cleared_us").alias("cleared_at"),
    )
