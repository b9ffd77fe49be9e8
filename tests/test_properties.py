"""Round trips and algebraic laws on generated rows (nulls, extremes and non-ASCII text included)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.functions import binary
from streamtables.operators import changelog as cl

INT32 = st.integers(-(2**31), 2**31 - 1)
INT64 = st.integers(-(2**63), 2**63 - 1)
TEXT = st.one_of(st.none(), st.text(max_size=12))
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.tuples(TEXT, st.one_of(st.none(), INT32), st.one_of(st.none(), INT64)), min_size=1, max_size=20))
def test_pack_then_unpack_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "f1 string, f2 int, f3 long")
    packed = df.select("*", binary.pack_record(F.col("f1"), F.col("f2"), F.col("f3")).alias("p"))
    f1, f2, f3 = binary.unpack_fields(F.col("p"))
    back = packed.select("f1", "f2", "f3", binary.unpack_reason(F.col("p")).alias("r"), f1.alias("g1"),
                         f2.alias("g2"), f3.alias("g3")).collect()
    for r in back:
        assert r["r"] is None
        assert (r["g1"], r["g2"], r["g3"]) == (r["f1"] or "", r["f2"] or 0, r["f3"] or 0)


ROW = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                    T.StructField("amount", T.DecimalType(10, 2))])
AMOUNT = st.one_of(st.none(), st.decimals(min_value=-99999999, max_value=99999999, places=2,
                                          allow_nan=False, allow_infinity=False))


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), INT64), TEXT, AMOUNT, st.sampled_from(cl.ROW_KINDS)),
                min_size=1, max_size=20))
def test_changelog_encode_then_decode_round_trip(spark, rows):
    schema = "id long, name string, amount decimal(10,2), _op string"
    df = spark.createDataFrame(rows, schema).withColumn("_seq", F.monotonically_increasing_id())
    encoded = cl.encode_changelog(df, ["id", "name", "amount"])
    decoded, rejects = cl.decode_changelog(encoded, "value", "_seq", ROW)
    assert rejects.count() == 0
    got = Counter(tuple(r) for r in decoded.select("id", "name", "amount", "_op").collect())
    assert got == Counter(tuple(r) for r in df.select("id", "name", "amount", "_op").collect())


KEY = st.sampled_from(["A", "B", "C", None])
