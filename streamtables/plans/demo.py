"""Jobs over ``demo_lines``: JSON lines of demo people (``id``, ``name``, ``age``,
``gender``, ``address``, ``createTime`` in epoch milliseconds), as landed in files,
numbered by ``line_no``; a repeated ``line_no`` is a copy.

Lines are parsed into Spark's ``VARIANT`` so every field's JSON type is checked
on the JVM: a line is good only when each field has its declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables import session
from streamtables.functions.parsing import computed_once, whole_json
from streamtables.functions.text import delimited_line, epoch_ms_to_second
from streamtables.operators.quality import quarantine
from streamtables.operators.tables import declare_table, rename_positional
from streamtables.operators.windows import hop_counts
from streamtables.sinks.files import read_lines, write_delimited, write_json_lines
from streamtables.sources.tables import read_table

DEMO_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), metadata={"comment": "position of the line in the landed files"}),
    T.StructField("id", T.StringType(), metadata={"comment": "person id"}),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("createTime", T.LongType(), metadata={"comment": "epoch milliseconds"}),
])
DEMO_FIELDS = ("id", "name", "age", "gender", "address", "createTime")
#: The delimited exports leave out ``age``.
DELIMITED_FIELDS = ["id", "name", "gender", "address", "createTime"]

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column, field: str) -> Column:
    """JSON type of a field: ``STRING``, ``BIGINT``, ``VOID`` (null) ..., or null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def demo_line_reason(v: Column) -> Column:
    """Why a parsed line is not a good demo person, or null."""
    optional_text = [(_kind(v, f).isNull() | _kind(v, f).isin("STRING", "VOID")) for f in ("name", "gender", "address")]
    age_kind = _kind(v, "age")
    age_ok = age_kind.isNull() | (age_kind == "VOID") | (
        age_kind.isin(*_INTEGER_KINDS) & F.try_variant_get(v, "$.age", "int").isNotNull())
    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
        .when(F.coalesce(_kind(v, "id"), F.lit("")) != "STRING", F.lit("bad_id"))
        .when(~F.coalesce(_kind(v, "createTime"), F.lit("")).isin(*_INTEGER_KINDS), F.lit("bad_createTime"))
        .when(~age_ok, F.lit("bad_age"))
        .when(~(optional_text[0] & optional_text[1] & optional_text[2]), F.lit("bad_text_field"))
    )


def parse_demo_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: good lines as typed rows with ``ts`` (createTime truncated to the
    second), rejects as ``(line_no, line, reason)``."""
    parsed = computed_once(lines.select("line_no", "line").distinct(), v=whole_json(F.col("line")))
    v = F.col("v")
    good, bad = quarantine(computed_once(parsed, problem=demo_line_reason(v)), F.col("problem"))
    typed = good.select(
        "line_no",
        *[F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
          for f in DEMO_SCHEMA.fields if f.name != "line_no"],
    )
    declared = declare_table(typed, "demo_people", DEMO_SCHEMA,
                             computed={"ts": epoch_ms_to_second(F.col("createTime"))})
    return declared, bad.select("line_no", "line", "reason")


def good_demo_rows(spark: SparkSession, base: str) -> DataFrame:
    good, _ = parse_demo_lines(read_table(spark, base, "demo_lines"))
    return good


def demo_json_ingest(spark: SparkSession, base: str, rejects: str | None = None) -> DataFrame:
    """Typed demo people with a second-precision event time; bad lines go to a quarantine table."""
    good, bad = parse_demo_lines(read_table(spark, base, "demo_lines"))
    bad.write.mode("append").parquet(rejects or session.job_dir(spark, "demo_rejects"))
    return good


def demo_hop_counts(spark: SparkSession, base: str, size_s: int = 86_400, slide_s: int = 2) -> DataFrame:
    """Row counts of one-day windows starting every 2 seconds (only windows with rows)."""
    good = good_demo_rows(spark, base)
    counts = hop_counts(good, F.unix_seconds("ts"), size_s, slide_s)
    return counts.select(F.timestamp_seconds("start_s").alias("startTime"), F.col("cnt").cast("long"))


def _export(spark: SparkSession, base: str, out: str | None, name: str, writer) -> DataFrame:
    target = out or session.job_dir(spark, name)
    writer(good_demo_rows(spark, base), target)
    return read_lines(spark, target)


def _export_delimited(spark: SparkSession, base: str, out: str | None, name: str, sep: str) -> DataFrame:
    """Write good rows as delimited lines and return those lines, whole even if a field holds a line break."""
    good = good_demo_rows(spark, base)
    write_delimited(good, out or session.job_dir(spark, name), DELIMITED_FIELDS, sep)
    return good.select(delimited_line([F.col(c) for c in DELIMITED_FIELDS], sep).alias("line"))


def demo_export_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Demo people as comma-separated lines without header (no ``age``)."""
    return _export_delimited(spark, base, out, "demo_csv", ",")


def demo_export_tsv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Demo people as tab-separated lines without header (no ``age``)."""
    return _export_delimited(spark, base, out, "demo_tsv", "\t")


def demo_export_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Demo people as JSON lines with all six fields (nulls left out), read back from the files."""
    return _export(spark, base, out, "demo_json",
                   lambda df, p: write_json_lines(df.select(*DEMO_FIELDS), p))


def positional_rename_demo(spark: SparkSession, base: str,
                           names: tuple[str, ...] = ("f_id", "f_name", "f_age", "f_gender", "f_address")) -> DataFrame:
    """Demo rows exposed as a view whose columns are named by position; extra fields dropped."""
    rows = good_demo_rows(spark, base).select(*DEMO_FIELDS)
    return rename_positional(rows, names, view="demo_positional")
