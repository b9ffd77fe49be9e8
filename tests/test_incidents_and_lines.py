"""Alerts, incidents and reviewed order lines on streams that land in any order."""

import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from streamtables.plans import streams
from streamtables.sources.tables import read_table
from streamtables.streaming.alerts import DAY_US, RisingProcessor


def _land_late(spark, base, landing, names, late):
    """The later half of each table lands first; then the rest and some rows again."""
    for run, part in enumerate((late, ~late | (F.col(names[1]) % 20 == 0))):
        yield run, read_table(spark, base, names[0]).where(part).write.parquet(f"{landing}/{names[0]}-{run}.parquet")


def _incidents(readings, alerts):
    """Incidents from all valid readings and the batch alerts, one device at a time."""
    fired = defaultdict(list)
    for a in alerts:
        fired[a["device"]].append((a["armed_at"], a["fired_at"]))
    per_device = defaultdict(set)
    for r in readings:
        per_device[r["device"]].add((r["ts"], r["reading_no"], r["value"]))
    out = []
    for device, rows in per_device.items():
        rows, rises = sorted(rows), []
        for row in rows:
            if not rises or row[2] < rises[-1][-1][2]:
                rises.append([])
            rises[-1].append(row)
        pending = sorted(fired[device])
        for k, rise in enumerate(rises):
            # A reading arms at most one alert, so times within the rise tell whose alert it is.
            cleared = rises[k + 1][0][0] if k + 1 < len(rises) else None
            mine = [a for a in pending if rise[0][0] <= a[0] <= rise[-1][0]]
            if mine:
                pending = [a for a in pending if a not in mine]
                out.append((device, *mine[0], len(mine), rise[-1][2], cleared))
    return sorted(out, key=str)


class _State:
    """Map, list or value state in memory that counts how often it is used."""

    calls = 0

    def __init__(self):
        self.kept = {}

    def _used(self, result=None):
        _State.calls += 1
        return result

    def keys(self):
        return self._used(list(self.kept))

    def getValue(self, key):
        return self._used(self.kept.get(key))

    def updateValue(self, key, value):
        self._used(self.kept.update({key: value}))

    def get(self):
        return self._used(self.kept.get("all", []))

    def put(self, values):
        self._used(self.kept.update(all=values))

    update = put

    def exists(self):
        return self._used("all" in self.kept)

    def clear(self):
        self._used(self.kept.clear())


def _net_changes(batches):
    """What a group of keys has published after some batches, without rows that were taken back."""
    processor, net = RisingProcessor(10_000_000), Counter()
    new_state = lambda *_: _State()
    processor.init(SimpleNamespace(getMapState=new_state, getListState=new_state, getValueState=new_state,
                                   registerTimer=lambda ms: None, deleteTimer=lambda ms: None))
    times = SimpleNamespace(getCurrentWatermarkInMs=lambda: 5 * DAY_US // 1000)
    for batch in batches:
        for row in processor.handleInputRows((0,), iter(batch), times):
            net[tuple(row)[:-1]] += row["_w"]
    return {row: weight for row, weight in net.items() if weight}


def test_keys_share_state_calls_and_late_readings_correct_each_key():
    # Readings made up for the test: many keys with few readings on five days.
    chance = random.Random(5)
    rows = [(0, f"key-{chance.randrange(300)}", chance.randrange(5) * DAY_US + chance.randrange(40) * 1_000_000, n, chance.randrange(6))
            for n in range(6_000)]
    _State.calls = 0
    expected = _net_changes([rows])
    assert _State.calls < 30
    assert set(expected.values()) == {1} and len(expected) > 300
    for _ in range(5):
        chance.shuffle(rows)
        cuts = sorted(chance.sample(range(len(rows)), 12))
        assert _net_changes([rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])] + [rows[:50]]) == expected
    # Each key alone gives the same rows as all together.
    alone = defaultdict(list)
    for row in rows:
        alone[row[1]].append(row)
    assert {row: weight for part in alone.values() for row, weight in _net_changes([part]).items()} == expected


def _reviewed_lines(orders, reviews):
    """Replay: each review, once, with the order rows live at its first commit."""
    def image(m):
        return m["before"] if m["op"] == "d" else m["after"]

    written = {}
    for m in sorted((m for m in reviews if m["op"] in ("c", "r") and m["after"]), key=lambda m: -m["source_pos"]):
        written[m["after"]["id"]] = m
    history = defaultdict(dict)
    for m in orders:
        if m["op"] is not None and image(m) is not None:
            history[image(m)["id"]][m["source_pos"]] = m
    out = []
    for review_id, r in written.items():
        for order_id, messages in history.items():
            seen = [p for p, m in messages.items() if m["source_ts_ms"] <= r["source_ts_ms"]]
            last = messages[max(seen)] if seen else None
            if last and last["op"] != "d" and last["after"]["orderInformationId"] is not None:
                o, v = last["after"], r["after"]
                if o["orderInformationId"] == v["orderInformationId"]:
                    out.append((review_id, order_id, r["source_ts_ms"], v["described"], v["comment"], o["orderInformationId"],
                                o["productId"], o["productCount"], o["priceSum"], o["receiverAddress"]))
    return sorted(out, key=str)


def test_reviewed_lines_are_those_of_the_time_of_writing(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    feeds = {name: read_table(spark, base, name) for name in ("order_feed", "review_feed")}
    for run, late in enumerate((True, False)):
        for name, feed in feeds.items():
            middle = F.col("source_ts_ms") >= 1_773_600_000_000
            part = middle if late else ~middle | (F.col("msg_offset") % 20 == 0)
            feed.where(part).write.parquet(str(tmp_path / "in" / f"{name}-{run}.parquet"))
        found = streams.review_order_lines_stream(spark, str(tmp_path / "in"), work=str(tmp_path / "w"))
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == _reviewed_lines(feeds["order_feed"].collect(), feeds["review_feed"].collect())
    assert rows
