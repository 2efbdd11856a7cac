"""Cleaning raw logger messages into telemetry with one row per inverter and time.

Rules, in order:

* a reading stamped before 2000-01-01 comes from a logger whose clock was reset
  and is dropped;
* exact re-sent copies of a message (same ``message_id``) count once;
* for each ``(inverter_id, measured_on)`` the message received last wins, ties
  going to the larger ``message_id``; its values are kept as sent, never merged
  with other messages;
* NaN and physically impossible values become NULL.

"Latest wins" is a max over ``(received_at, message_id)``. That merge is
associative, commutative and idempotent, which is what lets the batch, upsert,
incremental and streaming paths all converge to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import CHANNEL_BOUNDS, CHANNELS, CLOCK_RESET_BEFORE, is_nulled, valid_value

TELEMETRY_COLUMNS = ["plant_id", "inverter_id", "measured_on", "dc_current", "dc_voltage",
                     "ac_power", "received_at", "message_id"]
KEY = ["inverter_id", "measured_on"]


def not_clock_reset(measured_on: str = "measured_on"):
    return F.col(measured_on) >= F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz")


def validate_channels(df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Null out NaN and out-of-range channel values."""
    for ch in channels:
        lo, hi = CHANNEL_BOUNDS[ch]
        df = df.withColumn(ch, valid_value(ch, lo, hi))
    return df


def telemetry_columns(channels: Sequence[str] = CHANNELS) -> list[str]:
    return ["plant_id", "inverter_id", "measured_on", *channels, "received_at", "message_id"]


def latest_per_key(messages: DataFrame, channels: Sequence[str] = CHANNELS, partitions: int | None = None) -> DataFrame:
    """Keep the latest message per ``(inverter_id, measured_on)``.

    ``max`` over a struct led by ``(received_at, message_id)`` picks the winner
    in one aggregation. Messages are shuffled by inverter alone, once and
    unsorted: about one in a hundred is a copy, so sorting them for a map-side
    step gains nothing, and later steps per inverter find their rows together.
    Only the
    ``channels`` asked for ride in the struct, so the scan reads no others
    (fields inside an aggregated struct are not pruned by the optimizer).
    With ``partitions``, inverters are dealt over exactly so many.
    """
    payload = F.struct("received_at", "message_id", "plant_id", *channels)
    dealt = messages.repartition(*([partitions] if partitions else []), "inverter_id")
    return (dealt.groupBy(*KEY)
            .agg(F.max(payload).alias("m"))
            .select("m.plant_id", "inverter_id", "measured_on", *[f"m.{c}" for c in channels],
                    "m.received_at", "m.message_id"))


def clean_telemetry(readings: DataFrame, channels: Sequence[str] = CHANNELS, partitions: int | None = None) -> DataFrame:
    """Valid telemetry: one row per ``(inverter_id, measured_on)``, latest message wins.

    ``channels`` narrows the result to the value columns a caller needs; the
    winning message is the same whichever channels are kept. ``partitions`` tells
    over how many partitions the inverters are dealt.
    """
    valid_time = readings.filter(not_clock_reset())
    return validate_channels(latest_per_key(valid_time, channels, partitions), channels).select(*telemetry_columns(channels))


def classify_messages(readings: DataFrame) -> DataFrame:
    """One row per distinct message with its copy count and whether it wins its key.

    Rows with a reset clock are excluded here; :func:`clock_resets` returns them.
    """
    # Copies of a message share its inverter and time, so one shuffle by inverter serves both steps.
    msgs = (readings.filter(not_clock_reset()).repartition("inverter_id")
            .groupBy(*KEY, "message_id")
            .agg(F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in ("plant_id", "received_at")],
                 *[F.max(c).alias(c) for c in CHANNELS]))
    w = Window.partitionBy(*KEY).orderBy(F.col("received_at").desc(), F.col("message_id").desc())
    return msgs.withColumn("is_kept", F.row_number().over(w) == 1)


def clock_resets(readings: DataFrame) -> DataFrame:
    return readings.filter(~not_clock_reset())


def nulled_cells(df: DataFrame):
    """Number of channel cells of a row that validation turns NULL."""
    total = F.lit(0)
    for ch in CHANNELS:
        lo, hi = CHANNEL_BOUNDS[ch]
        total = total + is_nulled(ch, lo, hi).cast("long")
    return total


def quarantine(readings: DataFrame, classified: DataFrame) -> DataFrame:
    """Every input row that is not kept, with one reason.

    Reasons are checked in the order clock_reset, repeat (a further copy of a
    message already counted), superseded (an older message for the same key).
    """
    cols = ["message_id", "plant_id", "inverter_id", "measured_on", "received_at", *CHANNELS]
    resets = clock_resets(readings).select(*cols, F.lit("clock_reset").alias("reason"))
    repeats = (classified.filter(F.col("copies") > 1)
               .withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))))
               .select(*cols, F.lit("repeat").alias("reason")))
    superseded = classified.filter(~F.col("is_kept")).select(*cols, F.lit("superseded").alias("reason"))
    return resets.unionByName(repeats).unionByName(superseded)


def ingest_report(readings: DataFrame, classified: DataFrame) -> DataFrame:
    """Row counts per plant and day of ``measured_on`` (clock resets under their own date)."""
    resets = (clock_resets(readings)
              .groupBy("plant_id", F.to_date("measured_on").alias("day"))
              .agg(F.count(F.lit(1)).alias("rows_in"), F.count(F.lit(1)).alias("clock_resets"))
              .select("plant_id", "day", "rows_in", F.lit(0).cast("long").alias("kept"),
                      F.lit(0).cast("long").alias("repeats"), F.lit(0).cast("long").alias("superseded"),
                      "clock_resets", F.lit(0).cast("long").alias("nulled_values")))
    kept = F.col("is_kept")
    msgs = (classified
            .groupBy("plant_id", F.to_date("measured_on").alias("day"))
            .agg(F.sum("copies").cast("long").alias("rows_in"),
                 F.count(F.when(kept, 1)).alias("kept"),
                 F.sum(F.col("copies") - 1).cast("long").alias("repeats"),
                 F.count(F.when(~kept, 1)).alias("superseded"),
                 F.lit(0).cast("long").alias("clock_resets"),
                 F.coalesce(F.sum(F.when(kept, nulled_cells(classified))), F.lit(0)).cast("long")
                 .alias("nulled_values")))
    return (resets.unionByName(msgs)
            .groupBy("plant_id", "day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in
                   ("rows_in", "kept", "repeats", "superseded", "clock_resets", "nulled_values")]))


def _valid_sql(col: str) -> str:
    lo, hi = CHANNEL_BOUNDS[col]
    return (f"CASE WHEN isnan({col}) OR {col} < {lo} OR {col} > {hi} THEN NULL "
            f"ELSE {col} END AS {col}")


# Clean telemetry in plain SQL over the raw ``readings`` table (DuckDB dialect).
CLEAN_TELEMETRY_SQL = f"""
SELECT plant_id, inverter_id, measured_on,
       {_valid_sql('dc_current')},
       {_valid_sql('dc_voltage')},
       {_valid_sql('ac_power')},
       received_at, message_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY inverter_id, measured_on
                               ORDER BY received_at DESC, message_id DESC) AS rn
  FROM readings
  WHERE measured_on >= TIMESTAMP '{CLOCK_RESET_BEFORE}'
) WHERE rn = 1
"""


def with_clean(sql_body: str) -> str:
    """Prefix a query over ``t`` with the clean-telemetry common table expression."""
    return f"WITH t AS ({CLEAN_TELEMETRY_SQL})\n{sql_body}"


# Ingest report per plant and day, computed from the raw table.
INGEST_REPORT_SQL = f"""
WITH r AS (SELECT *, measured_on < TIMESTAMP '{CLOCK_RESET_BEFORE}' AS reset FROM readings),
m AS (
  SELECT message_id, count(*) AS copies, max(plant_id) AS plant_id, max(inverter_id) AS inverter_id,
         max(measured_on) AS measured_on, max(received_at) AS received_at,
         max(dc_current) AS dc_current, max(dc_voltage) AS dc_voltage, max(ac_power) AS ac_power
  FROM r WHERE NOT reset GROUP BY message_id
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY inverter_id, measured_on
                               ORDER BY received_at DESC, message_id DESC) = 1 AS is_kept
  FROM m
),
u AS (
  SELECT plant_id, CAST(measured_on AS DATE) AS day, count(*) AS rows_in, 0 AS kept, 0 AS repeats,
         0 AS superseded, count(*) AS clock_resets, 0 AS nulled_values
  FROM r WHERE reset GROUP BY ALL
  UNION ALL
  SELECT plant_id, CAST(measured_on AS DATE), sum(copies), count(*) FILTER (WHERE is_kept),
         sum(copies - 1), count(*) FILTER (WHERE NOT is_kept), 0,
         coalesce(sum(CASE WHEN is_kept THEN
             (CASE WHEN dc_current IS NOT NULL AND (isnan(dc_current) OR dc_current < 0 OR dc_current > 100) THEN 1 ELSE 0 END)
           + (CASE WHEN dc_voltage IS NOT NULL AND (isnan(dc_voltage) OR dc_voltage < 0 OR dc_voltage > 1500) THEN 1 ELSE 0 END)
           + (CASE WHEN ac_power IS NOT NULL AND (isnan(ac_power) OR ac_power < 0 OR ac_power > 100) THEN 1 ELSE 0 END)
         END), 0)
  FROM k GROUP BY ALL
)
SELECT plant_id, day, CAST(sum(rows_in) AS BIGINT) AS rows_in, CAST(sum(kept) AS BIGINT) AS kept,
       CAST(sum(repeats) AS BIGINT) AS repeats, CAST(sum(superseded) AS BIGINT) AS superseded,
       CAST(sum(clock_resets) AS BIGINT) AS clock_resets, CAST(sum(nulled_values) AS BIGINT) AS nulled_values
FROM u GROUP BY plant_id, day
"""
