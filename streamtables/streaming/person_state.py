"""What is known of each person, kept on a stream and published with every event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.ordered import OrderedScan, add_previous, add_running, last_n_values, running_aggregates
from streamtables.streaming import keyed_rows

SCHEMA = ("arrival_no long, id string, name string, age int, previous_age int, recent_ages array<int>, "
          "name_events long, min_age int, max_age int")
COLUMNS = ["arrival_no", "id", "name", "age", "previous_age", "recent_ages", "name_events", "min_age", "max_age"]
ORDER = ["arrival_no"]
RECENT = 5


def _advance(rows: DataFrame, before: DataFrame) -> DataFrame:
    """``rows`` with the state after each, continued from the last row of the person in ``before``."""
    named = running_aggregates(rows, ["id", "name"], ORDER, {"_events": ("count", F.lit(1))})
    aged = last_n_values(named.where("age IS NOT NULL"), ["id"], ORDER, "age", RECENT, "_recent")
    ageless = named.where("age IS NULL").withColumn("_recent", F.lit(None).cast("array<int>"))
    scan = OrderedScan(aged.unionByName(ageless), ["id"], ORDER)
    # An event without an age keeps the list of the latest event that has one.
    listed = F.when(F.col("age").isNotNull(), F.struct("arrival_no", "_recent"))
    local = add_running(scan, add_previous(scan, scan.df, {"_previous": "age"}, flag="_follows"), {
        "_min": ("min", "age"), "_max": ("max", "age"), "_list": ("max", listed)})

    last = before.groupBy("id").agg(F.max_by(F.struct("age", "recent_ages", "min_age", "max_age"), "arrival_no").alias("_last"))
    names = before.groupBy("id", "name").agg(F.max("name_events").alias("_named"))
    none = F.array().cast("array<int>")
    ages = F.concat(F.coalesce(F.col("_last.recent_ages"), none), F.coalesce(F.col("_list._recent"), none))
    return scan.finish(local).join(last, "id", "left").join(names, ["id", "name"], "left").select(
        "arrival_no", "id", "name", "age",
        F.when(F.col("_follows"), F.col("_previous")).otherwise(F.col("_last.age")).alias("previous_age"),
        F.slice(ages, F.greatest(F.size(ages) - RECENT + 1, F.lit(1)), RECENT).alias("recent_ages"),
        (F.coalesce("_named", F.lit(0)) + F.col("_events")).cast("long").alias("name_events"),
        F.least("_last.min_age", "_min").alias("min_age"), F.greatest("_last.max_age", "_max").alias("max_age"))


def run_person_state(spark: SparkSession, events: DataFrame, work: str) -> None:
    """Publish all available person events with the person's state; names and ids are never null."""
    keyed_rows.run_keyed_rows(spark, events.select("arrival_no", "id", "name", "age"), work, SCHEMA, "id", "arrival_no", ORDER, _advance)


def person_states(spark: SparkSession, work: str) -> DataFrame:
    """Every event with the state just after it."""
    return keyed_rows.latest_rows(keyed_rows.published_rows(spark, work, SCHEMA), "arrival_no").select(COLUMNS)
