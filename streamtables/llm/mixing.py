"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm import tables


def source_targets(sizes: DataFrame, weight: Column, max_repeat: float) -> DataFrame:
    """Target size of every source.

    ``sizes`` has one row per source (``source``, ``source_size``).  The sources share the
    total size by ``weight``, an expression over ``rank`` (0, 1, ... by code point, null
    last), ``source`` and ``source_size``.  No target exceeds ``max_repeat`` times its
    source's size; what is cut off is shared by weight among the others until none is above.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    everything = Window.partitionBy(F.lit(0))
    # Sources reach their limit in the order of limit / weight, so the limited ones are a prefix.
    before = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda total, used: F.sum(total).over(everything) - F.coalesce(F.sum(used).over(before), F.lit(0.0))
    limited = (
        ranked.withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("full", left("source_size", "limit") > F.col("fills_at") * left("weight", "weight"))
    )
    rest = lambda total, used: F.sum(total).over(everything) - F.sum(F.when(F.col("full"), F.col(used)).otherwise(0.0)).over(everything)
    share = F.col("weight") * rest("source_size", "limit") / rest("weight", "weight")
    return limited.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.least(share, "limit")).alias("target"))


def plan_mix(
    docs: DataFrame, size: Column, weight: Column, source: str = "source", key: str = "doc_id",
    max_repeat: float = 3.0, seed: int = 0,
) -> DataFrame:
    """Decide how often each document enters the mix.

    Every document of a source is expected target / source size times.  Along the source,
    ordered by size class, the expected copies are summed up from one random offset, and a
    document is taken once for each whole number that its stretch crosses.  Small and long
    documents are so drawn evenly, and the result depends on the rows and ``seed`` only.

    Adds ``size``, ``source_size``, ``target`` and ``copies`` (0 up to ``max_repeat``
    rounded up); they replace columns of the same name.  Null sources form one source.
    Documents of size 0 are counted like others; a source without any size has target 0 and
    gives no copies.  Repeated rows count as separate documents.  An empty table stays empty.
    """
    spark = docs.sparkSession
    slices = tables.buckets_for(spark)
    ids = F.xxhash64(F.lit(seed), docs[key])
    work = tables.packed(docs, source=docs[source], size=size.cast("long"), id_hash=ids)
    # One class per eighth of a doubling, in slices: a source of any size has many small buckets.
    size_class = F.floor(F.log2(F.col("size") + 1.0) * 8).cast("long")
    work = work.withColumn("bucket", size_class * slices + F.pmod("id_hash", F.lit(slices)))
    counts = tables.store(tables.bucket_counts(work, ["source"], "bucket", F.sum("size").alias("bucket_size")), "mix-buckets")
    sizes = counts.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = tables.store(source_targets(sizes, weight, max_repeat), "mix-targets").withColumnRenamed("source", "_of")
    numbered = tables.number_rows(work, ["source"], "bucket", [F.col("id_hash"), F.col("size")], counts, "place")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = lambda place: F.floor(offset + rate * place)
    mixed = numbered.join(targets, F.col("source").eqNullSafe(F.col("_of")))
    return tables.with_results(
        mixed, "row", size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
        copies=(crossed(F.col("place") + 1) - crossed(F.col("place"))).cast("int"),
    )


def mix(docs: DataFrame, size: Column, weight: Column, **options) -> DataFrame:
    """The mixed corpus: ``docs`` with each document as often as ``plan_mix`` takes it."""
    names = docs.columns
    held = docs.select(F.struct(*(docs[f"`{c}`"] for c in names)).alias("document"), docs[options.get("source", "source")].alias("source"), docs[options.get("key", "doc_id")].alias("doc_id"), size.alias("words"))
    planned = plan_mix(held, F.col("words"), weight, **{k: v for k, v in options.items() if k not in ("source", "key")})
    copies = planned.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.select("document.*")
