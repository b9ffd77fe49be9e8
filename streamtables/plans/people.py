"""Jobs over ``person_events``: person records in arrival order (``arrival_no``), where a
redelivered record repeats whole with the same ``arrival_no``.

The ordered jobs treat the whole table as one key or key by person id; both run as
two-level scans, so neither a hot person nor the global order lands on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables import session
from streamtables.functions import binary, text
from streamtables.operators.ordered import (
    last_n_values, pairwise_winner, previous_values, running_aggregates, running_map_entry,
)
from streamtables.sinks.files import write_lines
from streamtables.sources.tables import read_table

ORDER = ["arrival_no"]


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "person_events")


def recent_person_ids(spark: SparkSession, base: str, last_n: int = 5) -> DataFrame:
    """Each event with the ids of the latest ``last_n`` events so far, oldest first."""
    df = _events(spark, base).select("arrival_no", "id")
    return last_n_values(df, [], ORDER, "id", last_n, "recent_ids", drop_copies=True).select(
        "arrival_no", "id", "recent_ids")


def person_age_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each event with the running total of ages of its person id and the person's event count."""
    df = _events(spark, base).select("arrival_no", "id", "age")
    out = running_map_entry(df, [], "id", ORDER, "age", "id_age_total", count_out="events", drop_copies=True)
    return out.select("arrival_no", "id", "age", F.col("id_age_total").cast("long"), F.col("events").cast("long"))


def person_previous_age(spark: SparkSession, base: str) -> DataFrame:
    """Each event with the age and name of the same person's previous event."""
    df = _events(spark, base).select("arrival_no", "id", "age", "name")
    out = previous_values(df, ["id"], ORDER, {"previous_age": "age", "previous_name": "name"}, drop_copies=True)
    return out.select("arrival_no", "id", "age", "previous_age", "previous_name")


def older_of_pair(spark: SparkSession, base: str) -> DataFrame:
    """For each event, the older of it and the event just before it (ties and nulls favour the earlier)."""
    df = _events(spark, base).select("arrival_no", "id", "age")
    out = pairwise_winner(df, [], ORDER, "age", ["arrival_no", "id", "age"], prefix="older_", drop_copies=True)
    return out.select("arrival_no", F.col("older_arrival_no"), F.col("older_id"), F.col("older_age"))


def running_age_max(spark: SparkSession, base: str) -> DataFrame:
    """Each event with the greatest age seen so far over the whole table."""
    df = _events(spark, base).select("arrival_no", "id", "age")
    return running_aggregates(df, [], ORDER, {"max_age": ("max", "age")}, drop_copies=True).select(
        "arrival_no", "id", "age", "max_age")


def running_age_min_max(spark: SparkSession, base: str, seed: tuple[int, int] | None = None) -> DataFrame:
    """Each event with the least and greatest ages so far; ``seed`` starts both from given values."""
    df = _events(spark, base).select("arrival_no", "id", "age")
    out = running_aggregates(df, [], ORDER, {"min_age": ("min", "age"), "max_age": ("max", "age")},
                             drop_copies=True)
    lo, hi = F.col("min_age"), F.col("max_age")
    if seed is not None:
        lo, hi = F.least(lo, F.lit(seed[0])), F.greatest(hi, F.lit(seed[1]))
    return out.select("arrival_no", "id", "age", lo.alias("min_age"), hi.alias("max_age"))


def person_json(df: DataFrame) -> DataFrame:
    """``(arrival_no, json)`` with keys id, name, age, salary, createTime in that order."""
    return df.select("arrival_no", text.row_to_json(
        F.col("id"), F.col("name"), F.col("age"), F.col("salary"),
        text.timestamp_text(F.col("createTime")).alias("createTime")).alias("json"))


def person_json_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export person events as JSON lines (text files under ``out``), returning ``(arrival_no, json)``."""
    lines = person_json(_events(spark, base).distinct())
    target = out or session.job_dir(spark, "person_json_lines")
    write_lines(lines, target, "json")
    return lines


def pack_person_records(spark: SparkSession, base: str) -> DataFrame:
    """Each event packed as ``(name, age, arrival_no)`` in the binary record layout."""
    df = _events(spark, base).select("arrival_no", "name", "age").distinct()
    return df.select("arrival_no", binary.pack_record(F.col("name"), F.col("age"), F.col("arrival_no")).alias("packed"))
