"""Structured Streaming ingest of logger messages into stored telemetry.

A stream of message files (any folder a collector lands Parquet files in)
is read with an explicit schema, a bounded number of files per micro-batch,
and applied with ``foreachBatch``: each micro-batch is merged into the
day-partitioned telemetry table and the plant power, daily plant and
benchmark energy and per-inverter daily sums are recomputed for the days it
touches. The capacity gap is read from the daily table, so it is current
after every micro-batch.

No watermark is used on purpose: rows may arrive weeks late, and a day stays
open as long as rows for it arrive. State lives in the stored tables rather
than in the stream's state store, so it is bounded by the data, not by the
time a day stays open. Progress is the stream checkpoint; because applying a
micro-batch is idempotent (see :mod:`fleetspark.operators.upsert`), a batch
replayed after a restart changes nothing, which gives exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import energy, upsert
from fleetspark.sources.tables import READINGS_SCHEMA


def stream_telemetry(spark: SparkSession, landing: str, root: str, members: DataFrame,
                     files_per_batch: int = 1) -> None:
    """Consume every message file now in ``landing`` and stop; a later call resumes after them."""
    def each(batch: DataFrame, batch_id: int) -> None:
        upsert.apply_batch(spark, root, batch, members, str(batch_id))

    query = (spark.readStream.schema(READINGS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing)
             .writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    return upsert.telemetry_table(spark, root)


def fleet_power(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/fleet_power").select("plant_id", "measured_on", "plant_power_kw")


def daily_energy(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/daily_energy").select("plant_id", "day", "energy_mwh", "n_timestamps")


def capacity_gap(spark: SparkSession, root: str, inverters: DataFrame) -> DataFrame:
    """Per plant: the capacity gap over the streamed daily plant and benchmark energy."""
    size = inverters.groupBy("plant_id").agg(F.count(F.lit(1)).alias("fleet_size"))
    return energy.capacity_gap_from_daily(spark.read.parquet(f"{root}/daily_energy"), size)


def device_profiles(spark: SparkSession, root: str) -> DataFrame:
    return upsert.profiles_from_sums(spark.read.parquet(f"{root}/inverter_day_sums"))
