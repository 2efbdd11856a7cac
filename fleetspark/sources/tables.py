"""Readers for the fleet tables, always with an explicit schema.

A declared schema keeps a scan from inferring types file by file and makes a
drifted file fail loudly instead of silently changing a column's type. Column
pruning and filter pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("inverter_id", T.LongType()),
    T.StructField("measured_on", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("dc_current", T.DoubleType()),
    T.StructField("dc_voltage", T.DoubleType()),
    T.StructField("ac_power", T.DoubleType()),
])

INVERTERS_SCHEMA = T.StructType([
    T.StructField("inverter_id", T.LongType()),
    T.StructField("plant_id", T.LongType()),
    T.StructField("inverter_no", T.IntegerType()),
    T.StructField("serial_no", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("rated_ac_kw", T.DoubleType()),
    T.StructField("installed_on", T.DateType()),
    T.StructField("sensor_tags", T.ArrayType(T.StringType())),
])

PLANTS_SCHEMA = T.StructType([
    T.StructField("plant_id", T.LongType()),
    T.StructField("plant_code", T.StringType()),
    T.StructField("plant_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("capacity_kwp", T.DoubleType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("decommissioned_on", T.DateType()),
])

COHORT_MEMBERS_SCHEMA = T.StructType([
    T.StructField("plant_id", T.LongType()),
    T.StructField("inverter_id", T.LongType()),
    T.StructField("cohort", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "inverters": INVERTERS_SCHEMA,
    "plants": PLANTS_SCHEMA,
    "cohort_members": COHORT_MEMBERS_SCHEMA,
}

# Cohort names used by the analyses.
PLANT_OUTPUT = "plant_output"      # counts toward plant output
IMPUTE_DONOR = "impute_donor"      # healthy inverters whose profiles are averaged
IMPUTE_TARGET = "impute_target"    # profiles overwritten with the donor mean
BENCHMARK = "benchmark"            # standard inverters setting the potential output


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one fleet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def inverters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inverters")


def plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_members")


def cohort(members: DataFrame, name: str) -> DataFrame:
    """Distinct ``(plant_id, inverter_id)`` of one cohort; repeated rows count once."""
    return (members.filter(members.cohort == name)
            .select("plant_id", "inverter_id").distinct())
