"""Keeping stored telemetry and its daily aggregates current as messages arrive.

Stored tables are Parquet folders partitioned by ``day`` (the date of
``measured_on``). Merging a batch of messages touches only the days the batch
mentions:

1. days that the table does not have yet are cleaned like the full table (clock
   resets out, latest message per key, values validated) and written at once;
2. the stored rows of the other days are read (partition pruning) and merged with
   the batch by the same "latest wins" maximum;
3. these merged days are written to a staging folder of their own and then
   swapped in with a dynamic partition overwrite, which replaces exactly those
   days. A merge that stopped between the two is finished from its staging
   folder before the table is read again, so no day is lost.

"Latest wins" is associative, commutative and idempotent, so a batch merged
twice, merged after a stop midway, or merged out of order leaves the same
table. The derived tables (plant power per timestamp, daily energy and
per-inverter daily sums) are recomputed for the touched days from the stored
telemetry, never adjusted in place, so they are always a function of the
telemetry and a replayed batch cannot count anything twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.columns import dc_power_kw
from fleetspark.operators import energy
from fleetspark.operators.cleaning import (
    CHANNELS, KEY, TELEMETRY_COLUMNS, clock_resets, latest_per_key, not_clock_reset, validate_channels)
from fleetspark.sources.tables import READINGS_SCHEMA

DAY = "day"
TELEMETRY_SCHEMA = T.StructType([*(READINGS_SCHEMA[c] for c in TELEMETRY_COLUMNS), T.StructField(DAY, T.DateType())])
POWER_SCHEMA = ("plant_id long, measured_on timestamp_ntz, plant_power_kw double, n_reporting long, "
                "mean_power_kw double, n_benchmark long, day date")
#: Messages of one day that one task merges; days with more are dealt out by inverter.
DAY_PART = 4_000_000
#: Messages of new days up to which they are staged together with the days that the table has.
FEW = 100_000


def _fs(spark: SparkSession, path: str) -> tuple:
    """The file system of a path and the path as that file system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def by_day(df: DataFrame) -> DataFrame:
    """Bring the rows of a day together before writing; Spark splits large days and joins small ones."""
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({DAY}) */ * FROM {{rows}}", rows=df)


def with_day(t: DataFrame) -> DataFrame:
    return t.withColumn(DAY, F.to_date("measured_on"))


def overwrite_days(df: DataFrame, path: str) -> None:
    """Replace the ``day`` partitions present in ``df`` and leave the others as they are."""
    _replace_days(by_day(df), path)


def _replace_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def write_days(df: DataFrame, path: str, staging: str) -> None:
    """:func:`overwrite_days` for a ``df`` computed from ``path`` itself.

    ``df`` is first written below ``staging``, so that the overwrite never reads
    the partitions it replaces and can be repeated if it stops midway.
    """
    spark = df.sparkSession
    copy = f"{staging}/{uuid.uuid4().hex}"
    df.write.parquet(copy)
    _swap_in(spark, copy, path)
    fs, own = _fs(spark, copy)
    fs.delete(own, True)


def _swap_in(spark: SparkSession, copy: str, path: str) -> None:
    # A copy holds the rows of a day together already.
    _replace_days(spark.read.parquet(copy), path)
    fs, done = _fs(spark, f"{copy}.done")
    fs.create(done, True).close()


def finish_swaps(spark: SparkSession, path: str, staging: str) -> int:
    """Swap in every complete staging copy that no run has finished; returns their number.

    An incomplete copy belongs to a merge that never touched the table.
    """
    fs, folder = _fs(spark, staging)
    if not fs.exists(folder):
        return 0
    copies = [str(s.getPath()) for s in fs.listStatus(folder) if s.isDirectory()]
    open_ = [c for c in copies if _exists(spark, f"{c}/_SUCCESS") and not _exists(spark, f"{c}.done")]
    for copy in open_:
        _swap_in(spark, copy, path)
    return len(open_)


def _in_days(df: DataFrame, days: Sequence) -> DataFrame:
    return df.filter(F.col(DAY).isin(list(days)))


def read_days(spark: SparkSession, table: str, days: Sequence, schema: str | T.StructType) -> DataFrame:
    """The rows of the given days. Only their folders are listed, so a long history costs a small batch nothing."""
    held = [f"{table}/{DAY}={d}" for d in days if _exists(spark, f"{table}/{DAY}={d}")]
    if not held:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table).schema(schema).parquet(*held)


def touched_days(batch: DataFrame) -> list:
    """Distinct days a batch mentions; at most one per calendar day of the history."""
    rows = batch.select(F.to_date("measured_on").alias(DAY)).distinct().collect()
    return sorted(r[DAY] for r in rows)


class Outline(NamedTuple):
    """A batch of messages: its valid ones per day, and how many have a reset clock."""

    days: dict
    resets: int = 0

    @property
    def messages(self) -> int:
        return sum(self.days.values()) + self.resets


def outlines(messages: DataFrame, batch: Column) -> dict:
    """The outline of every batch; ``batch`` tells which one a message belongs to.

    One pass over two columns: at most two rows per batch and calendar day come back.
    """
    rows = (messages.groupBy(batch.alias("_batch"), F.to_date("measured_on").alias(DAY), (~not_clock_reset()).alias("_reset"))
            .agg(F.count(F.lit(1)).alias("_n")).collect())
    found: dict = {}
    for r in rows:
        if r[DAY] is None:
            continue
        days, resets = found.get(r["_batch"], Outline({}))
        if not r["_reset"]:
            days[r[DAY]] = r["_n"]
        found[r["_batch"]] = Outline(days, resets + (r["_n"] if r["_reset"] else 0))
    return found


def clean_batch(messages: DataFrame) -> DataFrame:
    """A batch cleaned like the full table: one validated row per key, latest message wins."""
    return validate_channels(latest_per_key(messages.filter(not_clock_reset()))).select(*TELEMETRY_COLUMNS)


def write_table(t: DataFrame, path: str) -> None:
    """Write telemetry as a day-partitioned table, replacing what was there."""
    by_day(with_day(t)).write.mode("overwrite").partitionBy(DAY).parquet(path)


def _merged_days(messages: DataFrame, largest: int) -> DataFrame:
    """The latest valid message per key with its day, all rows of a day in one task unless there are too many."""
    part = F.pmod(F.xxhash64("inverter_id"), F.lit(-(-largest // DAY_PART) or 1))
    near = with_day(messages).withColumn("_part", part)
    payload = F.struct("received_at", "message_id", "plant_id", *CHANNELS)
    latest = near.repartition(DAY, "_part").groupBy(DAY, "_part", *KEY).agg(F.max(payload).alias("m"))
    columns = [F.col(c if c in KEY else f"m.{c}").alias(c) for c in TELEMETRY_COLUMNS]
    return validate_channels(latest.select(*columns, DAY))


def merge_batch(spark: SparkSession, table: str, messages: DataFrame, staging: str,
                days: Mapping | None = None) -> list:
    """Merge raw messages into the stored telemetry at ``table``; returns the touched days.

    ``days`` are the batch's messages per day; a caller that knows them saves one pass over the batch.
    """
    finish_swaps(spark, table, staging)
    if days is None:
        days = next(iter(outlines(messages, F.lit(0)).values()), Outline({})).days
    if not days:
        return []
    valid = with_day(messages.filter(not_clock_reset())).select(*TELEMETRY_COLUMNS, DAY)
    held = {d for d in days if _exists(spark, f"{table}/{DAY}={d}")}
    new = [d for d in days if d not in held]
    if held and sum(days[d] for d in new) < FEW:
        # A second write would cost more than staging a few rows.
        held, new = set(days), []
    largest = max(days.values())
    if held:
        stored = read_days(spark, table, sorted(held), TELEMETRY_SCHEMA).select(*TELEMETRY_COLUMNS)
        own = _in_days(valid, sorted(held)).select(*TELEMETRY_COLUMNS)
        write_days(_merged_days(stored.unionByName(own), largest), table, staging)
    if new:
        _replace_days(_merged_days(_in_days(valid, new).select(*TELEMETRY_COLUMNS), largest), table)
    return sorted(days)


# --- derived tables, recomputed for the touched days -------------------------

def stored_days(spark: SparkSession, table: str, days: Sequence | None) -> DataFrame:
    t = spark.read.parquet(table) if days is None else read_days(spark, table, days, TELEMETRY_SCHEMA)
    return t.select(*TELEMETRY_COLUMNS)


def inverter_day_sums(t: DataFrame, min_dc_kw: float = 0.1) -> DataFrame:
    """Per inverter and day: the additive sums behind the profile means."""
    p = dc_power_kw()
    ratio = F.when((p > F.lit(min_dc_kw)) & F.col("ac_power").isNotNull(), F.col("ac_power") / p)
    return (t.groupBy("plant_id", "inverter_id", F.to_date("measured_on").alias(DAY))
            .agg(F.sum("ac_power").alias("sum_ac"), F.count("ac_power").alias("n_ac"),
                 F.sum("dc_current").alias("sum_current"), F.count("dc_current").alias("n_current"),
                 F.sum("dc_voltage").alias("sum_voltage"), F.count("dc_voltage").alias("n_voltage"),
                 F.sum(ratio).alias("sum_ratio"), F.count(ratio).alias("n_ratio"),
                 F.count(F.lit(1)).alias("n_readings")))


def profiles_from_sums(sums: DataFrame) -> DataFrame:
    """Device profiles from per-inverter daily sums (means of non-null values)."""
    g = sums.groupBy("plant_id", "inverter_id").agg(
        *[F.sum(c).alias(c) for c in ("sum_ac", "n_ac", "sum_current", "n_current", "sum_voltage",
                                      "n_voltage", "sum_ratio", "n_ratio", "n_readings")])

    def mean(s: str, n: str):
        return F.when(F.col(n) > 0, F.col(s) / F.col(n))

    return g.select("plant_id", "inverter_id", mean("sum_ac", "n_ac").alias("ac_power_kw"),
                    mean("sum_current", "n_current").alias("dc_current_a"),
                    mean("sum_voltage", "n_voltage").alias("dc_voltage_v"),
                    (F.lit(100.0) * mean("sum_ratio", "n_ratio")).alias("efficiency_pct"),
                    F.col("n_readings").cast("long").alias("n_readings"))


def refresh_derived(spark: SparkSession, root: str, members: DataFrame, days: Sequence | None,
                    tables: Sequence[str] = ("fleet_power", "daily_energy", "inverter_day_sums")) -> None:
    """Recompute the derived tables under ``root`` for ``days`` (all days when None)."""
    t = stored_days(spark, f"{root}/telemetry", days)
    # One row per inverter and cohort: in one partition they need no shuffle.
    members = members.coalesce(1)

    def power() -> DataFrame:
        return energy.power_by_timestamp(energy.annotate_cohorts(t, members))

    def daily_energy() -> DataFrame:
        # The stored power was just brought up to date, so the telemetry is not read again for it.
        if "fleet_power" not in tables:
            return energy.daily_energy_from_power(power())
        table = f"{root}/fleet_power"
        stored = spark.read.parquet(table) if days is None else read_days(spark, table, days, POWER_SCHEMA)
        return energy.daily_energy_from_power(stored.drop(DAY))

    # Power keeps the benchmark mean and daily energy the benchmark energy, so the capacity gap can be read from it.
    builders = {"fleet_power": lambda: with_day(power()), "daily_energy": daily_energy,
                "inverter_day_sums": lambda: inverter_day_sums(t)}
    for name in sorted(tables, key=list(builders).index):
        df = builders[name]()
        if days is None:
            df.write.mode("overwrite").partitionBy(DAY).parquet(f"{root}/{name}")
        else:
            # Computed from the telemetry, not from the table itself: no staging copy needed. The rows are
            # few but each day is a file of its own, so the days are dealt over all cores.
            _replace_days(df.repartition(spark.sparkContext.defaultParallelism, DAY), f"{root}/{name}")


def apply_batch(spark: SparkSession, root: str, messages: DataFrame, members: DataFrame | None,
                batch_id: str, tables: Sequence[str] = ("fleet_power", "daily_energy", "inverter_day_sums"),
                outline: Outline | None = None) -> list:
    """Merge one batch into ``root/telemetry``, quarantine its clock resets, refresh derived tables.

    Replaying the same ``batch_id`` rewrites the same quarantine partition and
    the same days, so a batch applied again after a failure changes nothing.
    ``outline``, when the caller already knows it, saves one pass over the batch.
    """
    outline = outline or next(iter(outlines(messages, F.lit(0)).values()), Outline({}))
    if outline.resets:
        (clock_resets(messages).withColumn("reason", F.lit("clock_reset")).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(f"{root}/quarantine"))
    days = merge_batch(spark, f"{root}/telemetry", messages, f"{root}/_staging/telemetry", outline.days)
    if days and members is not None and tables:
        refresh_derived(spark, root, members, days, tables)
    return days


def applied_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """The messages each applied batch had when it was last applied."""
    path = f"{root}/_applied"
    if not _exists(spark, path):
        return {}
    rows = spark.read.parquet(path).groupBy("batch").agg(F.max_by("messages", "applied_at").alias("messages")).collect()
    return {r.batch: r.messages for r in rows}


def mark_applied(spark: SparkSession, root: str, batch_id: str, messages: int) -> None:
    (spark.range(1, numPartitions=1)
     .select(F.lit(batch_id).alias("batch"), F.lit(messages).cast("long").alias("messages"),
             F.current_timestamp().alias("applied_at"))
     .write.mode("append").parquet(f"{root}/_applied"))


def telemetry_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/telemetry").select(*TELEMETRY_COLUMNS)
