"""Per-device totals kept as keyed streaming state, continued across runs and upgrades.

The state of a key is ``(readings, total, max_value, last_ts)`` in a value state named
``totals``.  Each run reads only input it has not seen (the checkpoint records the
file offsets), updates the state of the keys it touches and writes their new totals.

A stopped job's state can be read as a table through Spark's ``statestore`` source
and used to seed a *changed* job (a different processor and output) with
``initialState``.  Before its stream starts, the changed job writes the seeded keys'
rows in its new output form, so its output table is complete without re-reading
old input; keys that receive new input are then overwritten by the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from streamtables import session
from streamtables.functions.parsing import int32_reason, int32_value
from streamtables.streaming.runner import run_available
from streamtables.sources.tables import if_written

session.ship_with_tasks(__name__)

STATE_NAME = "totals"
STATE_SCHEMA = T.StructType([
    T.StructField("readings", T.LongType()), T.StructField("total", T.LongType()),
    T.StructField("max_value", T.IntegerType()), T.StructField("last_ts", T.TimestampType()),
])
TOTALS_SCHEMA = T.StructType([T.StructField("device", T.StringType())] + STATE_SCHEMA.fields)
TOTALS_WITH_MEAN_SCHEMA = T.StructType(TOTALS_SCHEMA.fields + [T.StructField("mean_value", T.DoubleType())])


def _fold(state: tuple | None, batch: pd.DataFrame) -> tuple:
    readings, total, max_value, last_ts = state if state is not None else (0, 0, None, None)
    readings += len(batch)
    total += int(batch["value"].astype("int64").sum())
    bmax = int(batch["value"].max())
    max_value = bmax if max_value is None else max(max_value, bmax)
    bts = batch["ts"].max()
    last_ts = bts if last_ts is None else max(pd.Timestamp(last_ts), pd.Timestamp(bts))
    return readings, total, max_value, pd.Timestamp(last_ts).to_pydatetime()


class DeviceTotals(StatefulProcessor):
    """Keeps ``(readings, total, max_value, last_ts)`` per device; emits the totals of touched devices."""

    with_mean = False

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(STATE_NAME, STATE_SCHEMA)

    def _current(self):
        return self.state.get() if self.state.exists() else None

    def _row(self, device: str, values: tuple) -> pd.DataFrame:
        readings, total, max_value, last_ts = values
        row = {"device": [device], "readings": [readings], "total": [total], "max_value": [max_value],
               "last_ts": [last_ts]}
        if self.with_mean:
            row["mean_value"] = [total / readings if readings else None]
        return pd.DataFrame(row)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        current = self._current()
        values = tuple(current) if current is not None else None
        for batch in rows:
            if len(batch):
                values = _fold(values, batch)
        if values is not None:
            self.state.update(values)
            yield self._row(key[0], values)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        seed = initialState.iloc[0]
        self.state.update((int(seed["readings"]), int(seed["total"]), int(seed["max_value"]),
                           pd.Timestamp(seed["last_ts"]).to_pydatetime()))

    def close(self) -> None:
        pass


class DeviceTotalsWithMean(DeviceTotals):
    """The changed job: the same state, and the mean value in the output."""

    with_mean = True


def valid_reading_stream(readings: DataFrame) -> DataFrame:
    """Valid readings as ``(reading_no, device, ts, value)``, each ``reading_no`` once.

    Deduplication keeps the ids seen so far in the query's state, so a reading that
    arrives again in a later run is still counted once.
    """
    valid = readings.where(int32_reason(F.col("raw_value")).isNull()).select(
        "reading_no", "device", "ts", int32_value(F.col("raw_value")).alias("value"))
    return valid.dropDuplicates(["reading_no"])


def _totals_stream(readings: DataFrame, processor: StatefulProcessor, schema: T.StructType,
                   initial: DataFrame | None = None) -> DataFrame:
    grouped = readings.groupBy("device")
    return grouped.transformWithStateInPandas(
        processor, schema, "Update", "None",
        initialState=initial.groupBy("device") if initial is not None else None)


def _versioned_sink(target: str):
    """A sink writing each micro-batch's changed keys to ``target/batch=<id>``, replacing
    that folder on replay, so a restarted batch never duplicates rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    return write


def latest_per_key(spark: SparkSession, target: str, key: str, schema: T.StructType,
                   runs: tuple[str, ...] = ()) -> DataFrame:
    """The current table of a versioned sink: per key, the row of the latest batch (and run)."""
    paths = [target, *runs]
    frames = []
    for i, p in enumerate(paths):
        df = if_written(lambda p=p: spark.read.parquet(p))
        if df is not None:
            frames.append(df.withColumn("_run", F.lit(i)))
    if not frames:
        return spark.createDataFrame([], schema)
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    latest = union.groupBy(key).agg(F.max_by(F.struct(*[c for c in schema.fieldNames() if c != key]),
                                             F.struct("_run", "batch")).alias("_v"))
    return latest.select(key, "_v.*")


def run_device_totals(spark: SparkSession, readings: DataFrame, checkpoint: str, target: str) -> None:
    """One incremental run: fold only input not yet seen into the checkpointed state and
    write the new totals of the touched devices."""
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    totals = _totals_stream(valid_reading_stream(readings), DeviceTotals(), TOTALS_SCHEMA)
    run_available(totals.writeStream.outputMode("update").foreachBatch(_versioned_sink(target)), checkpoint)


def device_totals_table(spark: SparkSession, target: str) -> DataFrame:
    """The per-device totals after the last run."""
    return latest_per_key(spark, target, "device", TOTALS_SCHEMA).select(*TOTALS_SCHEMA.fieldNames())


def last_batch(spark: SparkSession, target: str) -> int | None:
    """The latest micro-batch that wrote totals: the savepoint that a run leaves."""
    written = if_written(lambda: spark.read.schema("device string, batch long").parquet(target))
    return None if written is None else written.agg(F.max("batch")).first()[0]


def export_state(spark: SparkSession, checkpoint: str, batch: int | None = None) -> DataFrame:
    """The keyed state of a stopped totals job, as a table ``(device, readings, total, max_value, last_ts)``.

    With ``batch``, the state as it was after that micro-batch.
    """
    reader = spark.read.format("statestore").option("stateVarName", STATE_NAME)
    state = (reader if batch is None else reader.option("batchId", batch)).load(checkpoint)
    return state.select(F.col("key.device").alias("device"), "value.*")


def run_from_savepoint(spark: SparkSession, readings: DataFrame, seed: DataFrame, checkpoint: str, target: str) -> None:
    """Continue the totals job on ``readings`` from the exported state ``seed``."""
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    seed.select(*TOTALS_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{target}/batch=-1")
    totals = _totals_stream(valid_reading_stream(readings), DeviceTotals(), TOTALS_SCHEMA, initial=seed)
    run_available(totals.writeStream.outputMode("update").foreachBatch(_versioned_sink(target)), checkpoint)


def run_upgraded_totals(spark: SparkSession, readings: DataFrame, seed: DataFrame, checkpoint: str,
                        target: str) -> None:
    """Run the changed job (totals plus mean) seeded with an exported state table."""
    session.prepare(spark)
    session.use_rocksdb_state(spark)
    initial_rows = seed.select(*STATE_SCHEMA.fieldNames(), "device").select(
        "device", *STATE_SCHEMA.fieldNames(), (F.col("total") / F.col("readings")).alias("mean_value"))
    initial_rows.write.mode("overwrite").parquet(f"{target}/batch=-1")
    totals = _totals_stream(valid_reading_stream(readings), DeviceTotalsWithMean(), TOTALS_WITH_MEAN_SCHEMA,
                            initial=seed)
    run_available(totals.writeStream.outputMode("update").foreachBatch(_versioned_sink(target)), checkpoint)
