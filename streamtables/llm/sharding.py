"""Cut a corpus into shards of near equal bytes with a k-d tree over its metadata."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm import tables

#: A cut is searched in steps of this many bits of the coordinate.
_STEP_BITS = 12
#: Bits of a dimension, then of a hash that orders what has the same place in it.
_PLACE_BITS, _TIE_BITS = 24, 24
#: A group of equal texts above this part of a shard is spread over shards like other rows.
_WHOLE = 1 / 16


def _cuts(items: DataFrame, nodes: dict[int, int], dims: int) -> dict[int, tuple[int, int]]:
    """For every node that splits, its widest dimension and the coordinate of the cut.

    ``nodes`` maps a node to its number of shards.  The histograms have at most 2**12 rows
    a node, whatever the size of the corpus.
    """
    spans = items.groupBy("node").agg(
        F.sum("weight").alias("total"),
        *(f(F.shiftright(F.col("at")[d], _TIE_BITS)).alias(f"{name}{d}") for d in range(dims) for name, f in (("low", F.min), ("high", F.max))),
    ).collect()
    widest = {r["node"]: max(range(dims), key=lambda d: (r[f"high{d}"] - r[f"low{d}"], -d)) for r in spans}
    # Shards to the left of the cut are the smaller half of an odd number.
    wanted = {r["node"]: r["total"] * (nodes[r["node"]] // 2) / nodes[r["node"]] for r in spans}
    slack = {r["node"]: r["total"] / nodes[r["node"]] / 1000 for r in spans}
    low = dict.fromkeys(wanted, 0)
    below = dict.fromkeys(wanted, 0)
    cuts = {}
    for bits in range(_PLACE_BITS + _TIE_BITS - _STEP_BITS, -1, -_STEP_BITS):
        searched = [n for n in wanted if n not in cuts]
        if not searched:
            break
        part = F.lit(None).cast("long")
        for n in searched:
            c = F.col("at")[widest[n]]
            part = F.when((F.col("node") == n) & (F.shiftright(c, bits + _STEP_BITS) == (low[n] >> (bits + _STEP_BITS))), F.shiftright(c, bits)).otherwise(part)
        bins: dict[int, list] = {n: [] for n in searched}
        for r in items.withColumn("part", part).filter("part IS NOT NULL").groupBy("node", "part").agg(F.sum("weight").alias("weight")).collect():
            bins[r["node"]].append((r["part"], r["weight"]))
        for n in searched:
            for place, weight in sorted(bins[n]):
                if below[n] + weight > wanted[n]:
                    break
                below[n] += weight
            low[n] = place << bits
            short, over = wanted[n] - below[n], below[n] + weight - wanted[n]
            if min(short, over) <= slack[n] or bits == 0:
                cuts[n] = low[n] if short <= over else (place + 1) << bits
    return {n: (widest[n], cuts[n]) for n in cuts}


def shard(docs: DataFrame, text: str, key: str, shards: int, dims: Mapping[str, Column]) -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes.

    Starting from the whole corpus, a node is cut at the weighted median along its widest
    dimension until each leaf is one shard; with an odd number of shards the cut stands at
    the matching share.  ``dims`` are numbers from 0 to 1 computed from metadata.  Equal
    texts stay together, unless one text with its copies weighs more than a sixteenth of a
    shard.

    Adds ``size`` (UTF-8 bytes plus 8, so that empty texts count too), ``text_crc32``,
    ``shard`` and ``slot`` (from 0 without gaps within the shard); they replace columns of
    the same name.  Null texts count as empty, null dimensions as 0.  Repeated rows get
    slots of their own.  With fewer documents than shards, some shards stay empty.
    """
    spark = docs.sparkSession
    body = F.coalesce(docs[f"`{text}`"], F.lit(""))
    places = F.array(*(F.floor(F.least(F.greatest(F.coalesce(d.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * ((1 << _PLACE_BITS) - 1)).cast("long") for d in dims.values()))
    work = tables.packed(
        docs, size=(F.octet_length(body) + 8).cast("long"), text_crc32=F.crc32(body), text_hash=F.xxhash64(body),
        slice=F.pmod(F.xxhash64(docs[f"`{key}`"]), F.lit(1024)).cast("int"), places=places,
    )
    sliced = tables.store(
        work.groupBy("text_hash", "slice").agg(F.sum("size").alias("weight"), F.min("places").alias("places")), "shard-texts",
    )
    total = sliced.agg(F.sum("weight")).first()[0] or 0
    # At most 16 * shards texts can be that heavy.
    heavy = tables.store(sliced.groupBy("text_hash").agg(F.sum("weight").alias("w")).filter(F.col("w") > total * _WHOLE / shards).select(F.col("text_hash").alias("heavy")), "shard-heavy-texts")
    split = lambda df: df.join(F.broadcast(heavy), F.col("text_hash") == F.col("heavy"), "left").withColumn("slice", F.when(F.col("heavy").isNull(), F.lit(-1)).otherwise(F.col("slice"))).drop("heavy")
    tie = F.shiftrightunsigned(F.xxhash64("text_hash", "slice"), 64 - _TIE_BITS)
    items = tables.store(
        split(sliced).groupBy("text_hash", "slice").agg(F.sum("weight").alias("weight"), F.min("places").alias("places"))
        .withColumn("at", F.transform("places", lambda p: F.shiftleft(p, _TIE_BITS) + tie)).drop("places"), "shard-items",
    )
    # Node n holds the shards first[n] .. first[n] + count[n] - 1.
    node, count, placed = F.lit(0), {0: shards}, items
    while total and (wide := [n for n, c in count.items() if c > 1]):
        cuts = _cuts(placed.withColumn("node", node).filter(F.col("node").isin(wide)), count, len(dims))
        after = node
        for n in wide:
            if n not in cuts:  # no text got here
                count[n] = 1
                continue
            (dim, at), left = cuts[n], count[n] // 2
            after = F.when((node == n) & (F.col("at")[dim] >= at), F.lit(n + left)).otherwise(after)
            count[n + left], count[n] = count[n] - left, left
        placed = tables.store(placed.withColumn("node", after), "shard-nodes")
        node = F.col("node")
    placed = placed.withColumn("shard", node.cast("int")).select(F.col("text_hash").alias("_text"), F.col("slice").alias("_slice"), "shard")
    dealt = split(work.drop("places")).join(placed, (F.col("text_hash") == F.col("_text")) & (F.col("slice") == F.col("_slice"))).drop("_text", "_slice", "slice")
    order = F.xxhash64("text_hash", F.lit(1))
    bucketed = dealt.withColumn("bucket", F.pmod(F.xxhash64(F.col("row").getField(key)), F.lit(tables.buckets_for(spark))))
    counts = tables.store(tables.bucket_counts(bucketed, ["shard"], "bucket"), "shard-slots")
    numbered = tables.number_rows(bucketed, ["shard"], "bucket", [order], counts, "slot")
    return tables.with_results(numbered, "row", size=F.col("size"), text_crc32=F.col("text_crc32"), shard=F.col("shard"), slot=F.col("slot"))


def document_dims(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang") -> dict[str, Column]:
    """Length, source and language of a document as places between 0 and 1."""
    line = lambda c: F.pmod(F.xxhash64(docs[c]), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return {
        "length": F.log2(F.octet_length(docs[text]) + 1.0) / 31,
        "source": line(source),
        "language": line(lang),
    }
