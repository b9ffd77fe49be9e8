"""Exact links between sets that meet under common keys, without all pairs of a key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm import words
from streamtables.llm.arrow import ship_package

#: A key's sets are compared with each other in groups of about twice this many.
GROUP_SETS = 256


def _shared(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many codes each two of a few sets share, as a square table."""
    n_sets = len(bounds) - 1
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    column = np.cumsum(np.concatenate([[False], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, int)
    # Codes of a single set are shared with no other.
    common = np.flatnonzero(np.bincount(column, minlength=1) > 1)
    out = np.diag(np.diff(bounds)).astype(np.int64)
    np.fill_diagonal(out, 0)
    for lo in range(0, len(common), 1 << 13):
        part = common[lo : lo + (1 << 13)]
        first, last = np.searchsorted(column, [part[0], part[-1] + 1])
        place = np.searchsorted(part, column[first:last])
        inside = part[np.minimum(place, len(part) - 1)] == column[first:last]
        table = np.zeros((n_sets, len(part)), np.float32)
        table[owner[first:last][inside], place[inside]] = 1
        out += (table @ table.T).astype(np.int64)
    return out


def _smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a square table of links, the first row that links lead to."""
    least = np.arange(len(linked))
    while True:
        seen = np.where(linked, least, len(linked)).min(axis=1, initial=len(linked))
        if np.array_equal(nearer := np.minimum(least, seen), least):
            return least
        least = nearer


def decode_sets(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit codes of sets stored as bytes, and where each set's begin."""
    data, offsets = words.text_bytes(column)
    return data[offsets[0] : offsets[-1]].view(np.uint64), (offsets - offsets[0]) // 8


def with_hubs(members: DataFrame, others: DataFrame) -> DataFrame:
    """``members`` (``key``, ``node``, ``n_shingles``) with the hub of their key: the one that meets most ``others``."""
    ranked = members.join(others, "node").groupBy("key").agg(F.max(F.struct("others", "node", "n_shingles")).alias("hub"))
    return members.join(ranked.select("key", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("hub_shingles")), "key")


def links_between(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verified links between sets that share a key but were not joined by way of hubs.

    In each key, the sets that are not joined to its hub are compared with all others.  Both
    are dealt into parts, and each two parts are compared in a group of their own, so no task
    gets all sets of a frequent key.  A group returns one link for each set that it joins to
    another, not all its pairs.
    """
    placed = members.join(roots, "node", "left").select("key", "node", (F.col("node") == F.col("hub")).alias("is_hub"), F.coalesce("root", "node").alias("root"))
    of_hub = placed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.when(F.col("is_hub"), F.col("root"))).alias("hub_root"))
    told = placed.join(of_hub.filter("n > 2 AND low <> high"), "key").withColumn("apart", F.col("root") != F.col("hub_root"))
    parts = told.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("int").alias("parts"), F.ceil(F.sum(F.col("apart").cast("int")) / GROUP_SETS).cast("int").alias("apart_parts"))
    part, apart_part = (F.pmod(F.xxhash64("node"), F.col(n)).cast("int") for n in ("parts", "apart_parts"))
    as_other = F.transform(F.sequence(F.lit(0), F.col("apart_parts") - 1), lambda x: F.struct(part.alias("part"), x.alias("apart_part")))
    as_apart = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(x.alias("part"), apart_part.alias("apart_part")))
    places = F.when(F.col("apart"), F.array_union(as_other, as_apart)).otherwise(as_other)
    groups = told.join(parts, "key").select("key", "node", "root", F.explode(places).alias("place")).select("key", "place.*", "node", "root").join(sets, "node")

    def compare(table: pa.Table) -> pa.Table:
        node, root = (table[c].to_numpy() for c in ("node", "root"))
        codes, bounds = decode_sets(table["shingles"])
        n = np.diff(bounds)
        both = _shared(codes, bounds)
        alike = (100 * both >= percent * (n[:, None] + n[None] - both)) & (root[:, None] != root[None])
        least = _smallest_reachable(alike)
        linked = np.flatnonzero(least != np.arange(len(least)))
        return pa.table({"node": node[linked], "hub": node[least[linked]]})

    ship_package(members.sparkSession)
    return groups.groupBy("key", "part", "apart_part").applyInArrow(compare, "node long, hub long")
