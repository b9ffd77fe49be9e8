"""Source targets and host rates against step-by-step Python versions, on made-up figures."""

import random

import pytest
from pyspark.sql import functions as F

from streamtables.llm import hosts, mixing


def _targets(sizes: dict, weights: dict, most: float) -> dict:
    """Share out the total by weight; cut what is above its limit, and share that out again."""
    target, left, sharing = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and sharing:
        total = sum(weights[s] for s in sharing)
        given = {s: target[s] + left * weights[s] / total for s in sharing}
        left = sum(max(0.0, g - most * sizes[s]) for s, g in given.items())
        target |= {s: min(g, most * sizes[s]) for s, g in given.items()}
        sharing = {s for s in sharing if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_stop_at_their_limit(spark, seed):
    pick = random.Random(seed)
    names = [f"s{k:02}" for k in range(pick.choice([1, 3, 8, 20]))] + [None]
    # Sources of very different sizes, so that some are cut, and others only once these are.
    sizes = {n: int(10 ** pick.uniform(0, 6)) for n in names}
    table = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table, F.col("rank") % 3 + 1, 3.0).collect()}
    expected = _targets(sizes, {n: k % 3 + 1 for k, n in enumerate(names)}, 3.0)
    assert found == pytest.approx(expected, rel=1e-6)
    assert sum(found.values()) == pytest.approx(sum(sizes.values()))
    if len(names) > 3:
        assert any(found[n] == pytest.approx(3 * sizes[n]) for n in names)


def test_host_rates_shrink_towards_the_mean(spark):
    pick = random.Random(5)
    pages = [(f"h{h}", pick.random() < chance) for h, (n, chance) in enumerate([(1, 1.0), (3, 0.9), (40, 0.8), (200, 0.1), (500, 0.05), (30, 0.3)]) for _ in range(n)]
    found = {r["host"]: r["rate_bad"] for r in hosts.host_rates(spark.createDataFrame(pages, "host string, failed boolean"), "host", {"bad": F.col("failed")}).collect()}
    count = {h: [f for x, f in pages if x == h] for h in {x for x, _ in pages}}
    total, mean = len(pages), sum(f for _, f in pages) / len(pages)
    seen = sum(len(c) * (sum(c) / len(c) - mean) ** 2 for c in count.values()) / total
    by_chance = mean * (1 - mean) * (len(count) - 1) / total
    strength = max(2.0, mean * (1 - mean) / (seen - by_chance) - 1)
    assert found == pytest.approx({h: (sum(c) + strength * mean) / (len(c) + strength) for h, c in count.items()})
    # One failing page does not condemn a host as forty do.
    assert found["h0"] < found["h2"]
