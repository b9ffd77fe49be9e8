"""Two-level ordered scans equal plain single-task windows, also when keys are cut into splits."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtables.operators.ordered import OrderedScan, last_n_values, previous_values, running_aggregates
from streamtables.operators.windows import hop_counts


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for i in range(600):
        # One hot key holds about half the rows; a null key and null values are included on purpose.
        key = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", None])
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        out.append((key, i * 3 + rng.randint(0, 2), value))
    out += out[::37]  # copies of whole rows
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "k string, o long, v int")


def plain(df, keys, expr_fn):
    dedup = df.dropDuplicates(["k", "o"]) if keys else df.dropDuplicates(["o"])
    w = Window.partitionBy(*keys).orderBy("o")
    return dedup.select("k", "o", "v", *expr_fn(w))


def collect(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("rows_per_split", [7, 50, 10_000])
def test_running_aggregates(df, keys, rows_per_split):
    got = running_aggregates(df, keys, ["o"], {"s": ("sum", "v"), "n": ("count", F.lit(1)),
                                               "mx": ("max", "v"), "mn": ("min", "v")},
                             drop_copies=True, rows_per_split=rows_per_split)
    run = lambda w: [F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mx"),
                     F.min("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("mn")]
    cols = ["k", "o", "v", "s", "n", "mx", "mn"]
    assert collect(got, cols) == collect(plain(df, keys, run), cols)


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("rows_per_split", [7, 10_000])
def test_exclusive_running_max(df, keys, rows_per_split):
    got = running_aggregates(df, keys, ["o"], {"mx": ("max", "v")}, drop_copies=True,
                             rows_per_split=rows_per_split, exclusive=True)
    want = plain(df, keys, lambda w: [F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx")])
    assert collect(got, ["k", "o", "mx"]) == collect(want, ["k", "o", "mx"])


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("rows_per_split", [5, 10_000])
def test_previous_values(df, keys, rows_per_split):
    got = previous_values(df, keys, ["o"], {"pv": "v", "po": "o"}, drop_copies=True,
                          rows_per_split=rows_per_split, flag="has")
    want = plain(df, keys, lambda w: [F.lag("v").over(w).alias("pv"), F.lag("o").over(w).alias("po"),
                                      (F.row_number().over(w) > 1).alias("has")])
    cols = ["k", "o", "pv", "po", "has"]
    assert collect(got, cols) == collect(want, cols)


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("n", [1, 3, 6])
@pytest.mark.parametrize("rows_per_split", [4, 10_000])
def test_last_n_values(df, keys, n, rows_per_split):
    got = last_n_values(df, keys, ["o"], "v", n, "lst", drop_copies=True, rows_per_split=rows_per_split)
    want = plain(df, keys, lambda w: [F.collect_list("v").over(w.rowsBetween(-(n - 1), 0)).alias("lst")])
    # collect_list skips nulls, so compare against the same definition.
    assert collect(got, ["k", "o", "lst"]) == collect(want, ["k", "o", "lst"])


@pytest.mark.parametrize("panes_per_split", [3, 10_000])
def test_hop_counts_equal_native_windows(spark, panes_per_split):
    rng = random.Random(3)
    ts = [rng.randint(0, 400) for _ in range(60)] + [1000, 1000, 5000]
    df = spark.createDataFrame([(t,) for t in ts], "t long")
    got = hop_counts(df, "t", 40, 4, panes_per_split=panes_per_split)
    native = df.select(F.timestamp_seconds("t").alias("ts")).groupBy(
        F.window("ts", "40 seconds", "4 seconds")).count().select(
        F.unix_seconds("window.start").alias("start_s"), F.col("count").alias("cnt"))
    assert collect(got, ["start_s", "cnt"]) == collect(native, ["start_s", "cnt"])


@pytest.mark.parametrize("split_width", [5, 1_000_000])
def test_fixed_width_splits(df, split_width):
    got = running_aggregates(df, [], ["o"], {"s": ("sum", "v")}, drop_copies=True, split_width=split_width)
    want = plain(df, [], lambda w: [F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s")])
    assert collect(got, ["o", "s"]) == collect(want, ["o", "s"])


@pytest.mark.parametrize("keys", [["device"], []])
def test_an_outlier_does_not_fill_one_split(spark, keys):
    rows = spark.range(20_000).select(F.lit("a").alias("device"), F.when(F.col("id") == 0, 10**12).otherwise(F.col("id")).alias("at"))
    rows = rows.union(spark.range(3_000).select(F.lit("b"), "id")) if keys else rows
    scan = OrderedScan(rows, keys, ["at"], rows_per_split=1_000)
    assert scan.df.groupBy(*keys, "_split").count().agg(F.max("count")).first()[0] <= 2_000


def test_splits_are_found_among_any_number_of_cuts(spark):
    """Values below, at and above each cut, among none to a few thousand cuts."""
    from pyspark.sql import functions as F

    from streamtables.operators.ordered import _split_at

    for n_cuts in (0, 1, 2, 3, 7, 8, 3000):
        cuts = [2.0 * k for k in range(n_cuts)]
        rows = spark.range(-3, 2 * n_cuts + 3).select(F.col("id").cast("double").alias("_ord"))
        array = F.from_json(F.lit(str(cuts)), "array<double>")
        for r in rows.select("_ord", _split_at(array, n_cuts).alias("split")).collect():
            assert r["split"] == min(n_cuts, max(0, -(-int(r["_ord"]) // 2)))
    assert spark.sql("SELECT CAST(NULL AS DOUBLE) AS _ord").select(_split_at(array, n_cuts)).first()[0] == 0
