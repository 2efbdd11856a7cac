"""Whole jobs over one plant's wide 5-minute export.

The export is loaded into long telemetry keyed by ``inverter_no`` and then
runs through the same operators as the fleet tables, with the plant's own
inverter roles below. Every job writes its stage tables under the job folder
and returns the final table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.functions.columns import CHANNELS, device_label, device_name
from fleetspark.operators import energy, forecast, neighbors, pca, profiles, regression, timeseries
from fleetspark.operators.cleaning import clean_telemetry
from fleetspark.session import job_root
from fleetspark.sources import export, tables
from fleetspark.sources.tables import table_path

# Inverter roles in the exported plant (by inverter number).
FAULTY = (4, 6, 7)                 # low current or low efficiency; not healthy
NOT_IN_OUTPUT = (4, 7)             # left out of the plant output
BENCHMARK = (2, 3, 8, 9, 10, 11, 12, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23, 24)  # standard inverters
IMPUTE_TARGET = (5,)               # no voltage sensor: voltage and efficiency are filled
FLEET_SIZE = 24                    # inverters of the plant
REGRESSION_INVERTER = 1            # inverter whose conversion is modelled

_ONE = "_series"


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long telemetry of the export: one row per parsed timestamp and inverter."""
    return export.long_export(export.read_export(spark, table_path(data_dir, "plant_export")))


def ingest_plant_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export, quarantine unparsed stamps and store the long table."""
    root = job_root(spark, "ingest_plant_export", data_dir)
    wide = export.read_export(spark, table_path(data_dir, "plant_export"))
    export.export_quarantine(wide).write.mode("overwrite").parquet(f"{root}/quarantine")
    return _store(spark, export.long_export(wide), f"{root}/telemetry")


def _profiles(long: DataFrame) -> DataFrame:
    prof = profiles.device_profiles(long, keys=("inverter_no",))
    all_nos = prof.select("inverter_no")
    donors = all_nos.filter(~F.col("inverter_no").isin(*FAULTY))
    targets = all_nos.filter(F.col("inverter_no").isin(*IMPUTE_TARGET))
    imputed = profiles.impute_from_donors(prof, donors, targets, keys=(), id_col="inverter_no")
    return imputed.select("inverter_no", device_name("inverter_no").alias("device_name"), *profiles.FEATURES,
                          "n_readings", "imputed")


def export_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_root(spark, "export_device_profiles", data_dir)
    return _store(spark, _profiles(load(spark, data_dir)), f"{root}/profiles")


def export_dbscan_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density labels and map position of the export's inverters; writes the noise list."""
    root = job_root(spark, "export_dbscan_anomalies", data_dir)
    prof = _store(spark, _profiles(load(spark, data_dir)), f"{root}/profiles")
    pts = profiles.complete_points(prof, profiles.FEATURES)
    z = profiles.standardize(pts, profiles.FEATURES, profiles.Z_FEATURES, keys=()).select(
        "inverter_no", *profiles.Z_FEATURES)
    labels = neighbors.dbscan(z, profiles.Z_FEATURES, eps=1.5, min_samples=3, keys=(), id_col="inverter_no")
    axes = pca.principal_axes(z, profiles.Z_FEATURES, keys=())
    scores = pca.project(z, axes, profiles.Z_FEATURES, keys=()).select("inverter_no", "pc1", "pc2")
    out = _store(spark, labels.join(scores, "inverter_no", "left")
                 .select("inverter_no", "label", "role", "pc1", "pc2"), f"{root}/labels")
    (out.filter(F.col("label") == -1).select("inverter_no", device_label("inverter_no").alias("device_label"))
     .write.mode("overwrite").parquet(f"{root}/anomalies"))
    return out


def _plant_power(long: DataFrame) -> DataFrame:
    flagged = (long.withColumn("in_plant_output", ~F.col("inverter_no").isin(*NOT_IN_OUTPUT))
               .withColumn("in_benchmark", F.col("inverter_no").isin(*BENCHMARK)))
    return energy.power_by_timestamp(flagged, keys=(), output_flag="in_plant_output",
                                     benchmark_flag="in_benchmark")


def _daily_series(long: DataFrame) -> DataFrame:
    daily = energy.daily_energy_from_power(_plant_power(long), keys=())
    return timeseries.daily_series(daily, keys=())


def export_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_root(spark, "export_daily_series", data_dir)
    return _store(spark, _daily_series(load(spark, data_dir)), f"{root}/series")


def export_capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = energy.daily_energy_from_power(_plant_power(load(spark, data_dir)), keys=())
    size = daily.sparkSession.range(1).select(F.lit(FLEET_SIZE).cast("long").alias("fleet_size"))
    gap = energy.capacity_gap_from_daily(daily, size, keys=())
    return gap.select("actual_mwh", "potential_mwh", "loss_mwh", "loss_pct", "monthly_loss_mwh")


def onboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the export's readings to the fleet telemetry wherever the fleet has none, and write that table.

    The export's columns belong to the inverters whose sensor tags name them.
    """
    root = job_root(spark, "onboard_export", data_dir)
    cols = ["plant_id", "inverter_id", "measured_on", *CHANNELS]
    fleet = clean_telemetry(tables.readings(spark, data_dir)).select(*cols)
    wide = export.read_export(spark, table_path(data_dir, "plant_export"))
    inverters = tables.inverters(spark, data_dir)
    mapping = export.tagged_columns(wide.columns, inverters)
    if mapping:
        rows = (export.long_export(wide, mapping, "inverter_id", "long")
                .join(inverters.select("inverter_id", "plant_id"), "inverter_id", "inner").select(*cols))
        fleet = fleet.unionByName(rows.join(fleet, ["inverter_id", "measured_on"], "left_anti"))
    return _store(spark, fleet, f"{root}/telemetry")


def export_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day holdout forecast of the export's daily energy; writes metrics and the 2024 outlook."""
    root = job_root(spark, "export_forecast", data_dir)
    series = _store(spark, _daily_series(load(spark, data_dir)), f"{root}/series").withColumn(_ONE, F.lit(0))
    split = timeseries.holdout_split(series, keys=(_ONE,), n_test=30)
    fc = _store(spark, forecast.holdout_forecast(split, keys=(_ONE,), n_test=30), f"{root}/forecasts")
    timeseries.error_metrics(fc, keys=()).write.mode("overwrite").parquet(f"{root}/metrics")
    monthly = timeseries.monthly_totals(series, keys=(_ONE,))
    forecast.outlook(monthly, keys=(_ONE,)).drop(_ONE).write.mode("overwrite").parquet(f"{root}/outlook")
    return fc.select("period", "actual", "forecast")


def power_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model one inverter's AC power with the three regressors; writes predictions and metrics."""
    root = job_root(spark, "power_regression", data_dir)
    long = load(spark, data_dir).filter(F.col("inverter_no") == REGRESSION_INVERTER)
    feats = regression.features(long, keys=("inverter_no",))
    split = _store(spark, regression.random_split(feats, keys=("inverter_no",)), f"{root}/split")
    preds = regression.all_predictions(split, keys=("inverter_no",))
    preds = _store(spark, preds.withColumn("residual", F.col("label") - F.col("prediction")), f"{root}/predictions")
    metrics = regression.compare(split, preds, keys=("inverter_no",)).drop("inverter_no")
    return _store(spark, metrics, f"{root}/metrics")




def write_plant_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant's telemetry as a wide export of its own, with the columns that were written."""
    from fleetspark.plans import queries
    root = job_root(spark, "write_plant_exports", data_dir)
    t = queries.telemetry_by_inverter(spark, data_dir)
    export.write_exports(t, tables.inverters(spark, data_dir), f"{root}/exports").write.mode("overwrite").parquet(f"{root}/columns")
    return spark.read.parquet(f"{root}/columns")
