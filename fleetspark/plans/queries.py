"""Named queries over a folder of fleet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected. Queries that depend
on the clean telemetry rebuild it from the raw messages, so every query runs
over the whole input and its cost grows with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import device_label
from fleetspark.operators import (cleaning, clusters, energy, explore, forecast, neighbors, pca, performance, profiles,
                                  regression, shortfall, timeseries)
from fleetspark.session import job_root
from fleetspark.sources import store, tables


def telemetry(spark: SparkSession, data_dir: str, channels=("dc_current", "dc_voltage", "ac_power")) -> DataFrame:
    """Clean telemetry rebuilt from the raw messages, with the value columns asked for."""
    return cleaning.clean_telemetry(tables.readings(spark, data_dir), channels)


AC_ONLY = ("ac_power",)


# --- cleaning ---------------------------------------------------------------

def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry(spark, data_dir)


# --- energy -----------------------------------------------------------------

def fleet_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.fleet_power(telemetry(spark, data_dir, AC_ONLY), tables.cohort_members(spark, data_dir))


def benchmark_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.benchmark_power(telemetry(spark, data_dir, AC_ONLY), tables.cohort_members(spark, data_dir))


def daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.daily_energy(telemetry(spark, data_dir, AC_ONLY), tables.cohort_members(spark, data_dir))


def inverter_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.inverter_daily_energy(telemetry(spark, data_dir, AC_ONLY))


def capacity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return energy.capacity_gap(telemetry(spark, data_dir, AC_ONLY), tables.cohort_members(spark, data_dir),
                               tables.inverters(spark, data_dir))


# --- profiles ---------------------------------------------------------------

def inverter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capacity gap of each plant by inverter, with the part that is missing data."""
    return energy.inverter_losses(telemetry(spark, data_dir, AC_ONLY), tables.cohort_members(spark, data_dir),
                                  tables.inverters(spark, data_dir))


def loss_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inverter's monthly shortfall by cause: missing data, low DC input or poor conversion."""
    return shortfall.loss_causes(telemetry(spark, data_dir), tables.cohort_members(spark, data_dir),
                                 tables.inverters(spark, data_dir))


def energy_with_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plant energy with missing AC readings estimated from DC values or peers, written as a daily table."""
    t = telemetry_by_inverter(spark, data_dir)
    found = shortfall.energy_with_estimates(t, tables.cohort_members(spark, data_dir),
                                            regression.linear_fit(regression.features(t)))
    path = f"{job_root(spark, 'energy_with_estimates', data_dir)}/daily"
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.device_profiles(telemetry(spark, data_dir))


def imputed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.imputed_profiles(device_profiles(spark, data_dir), tables.cohort_members(spark, data_dir))


def standardize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.standardize_profiles(imputed_profiles(spark, data_dir))


# --- exploratory statistics -------------------------------------------------

def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.box_stats(telemetry(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.approx_box_stats(telemetry(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.histogram(telemetry(spark, data_dir, AC_ONLY))


def conversion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.conversion_curve(telemetry(spark, data_dir))


def mppt_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.mppt_curve(telemetry(spark, data_dir, ("dc_current", "dc_voltage")))


def channel_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.channel_correlation(telemetry(spark, data_dir))


def device_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.device_correlation(telemetry(spark, data_dir, AC_ONLY))


# --- daily and monthly series -----------------------------------------------

def _plant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_energy(spark, data_dir)


def daily_energy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily energy per plant, written as a table and read back.

    The series is small (one row per plant and day) but sits at the end of a
    long lineage over the readings; writing it cuts that lineage so the
    forecasting stages that follow start from a stored table.
    """
    series = timeseries.daily_series(_plant_daily(spark, data_dir))
    path = f"{job_root(spark, 'daily_energy_series', data_dir)}/series"
    series.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.monthly_totals(timeseries.daily_series(_plant_daily(spark, data_dir)))


def peak_and_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.peak_and_trough(monthly_energy(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.seasonal_naive_metrics(timeseries.daily_series(_plant_daily(spark, data_dir)))


# --- forecasting ------------------------------------------------------------

def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_series(_plant_daily(spark, data_dir))


def holt_winters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.fixed_forecast(_series(spark, data_dir))


def holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.fitted_forecast(_series(spark, data_dir))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts made every week of each plant's history missed, by days ahead."""
    return forecast.error_by_horizon(daily_energy_series(spark, data_dir))


def period_slice(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2023, 8, 15),
                 end: dt.date = dt.date(2023, 11, 20)) -> DataFrame:
    """The daily energy series between two dates; gaps are filled before it is cut."""
    return timeseries.period_slice(_series(spark, data_dir), start, end)


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing or very low days per plant, with measured and assumed energy."""
    root = job_root(spark, "outage_periods", data_dir)
    _plant_daily(spark, data_dir).write.mode("overwrite").parquet(f"{root}/daily_energy")
    daily = spark.read.parquet(f"{root}/daily_energy")
    return timeseries.outage_periods(timeseries.daily_series(daily), daily)


def monthly_outlook_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 36 months per plant followed by the outlook, written as one table to chart or report."""
    root = job_root(spark, "monthly_outlook_history", data_dir)
    timeseries.monthly_totals(_series(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/monthly_energy")
    monthly = spark.read.parquet(f"{root}/monthly_energy")
    past = timeseries.recent_history(monthly, n=36).select(
        "plant_id", "period", F.col("value").alias("actual"), F.lit(None).cast("double").alias("forecast"))
    ahead = forecast.outlook(monthly).select("plant_id", "period", F.lit(None).cast("double").alias("actual"), "forecast")
    past.unionByName(ahead).write.mode("overwrite").parquet(f"{root}/history_and_outlook")
    return spark.read.parquet(f"{root}/history_and_outlook")


def short_term_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 30 days per plant, forecast them from the rest and score them.

    Writes the per-plant error metrics and the last 90 train days beside the
    forecasts, and returns the forecasts read back from their table.
    """
    root = job_root(spark, "short_term_forecast", data_dir)
    split = timeseries.holdout_split(_series(spark, data_dir), n_test=30)
    split.write.mode("overwrite").parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    fc = forecast.holdout_forecast(split, n_test=30)
    fc.write.mode("overwrite").parquet(f"{root}/forecasts")
    fc = spark.read.parquet(f"{root}/forecasts")
    timeseries.error_metrics(fc).write.mode("overwrite").parquet(f"{root}/metrics")
    (timeseries.recent_history(split.filter("split = 'train'"), n=90)
     .select("plant_id", "period", "value").write.mode("overwrite").parquet(f"{root}/recent_train"))
    return fc


def monthly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.outlook(monthly_energy(spark, data_dir))


# --- principal components ---------------------------------------------------

def _imputed_and_members(spark: SparkSession, data_dir: str):
    return imputed_profiles(spark, data_dir), tables.cohort_members(spark, data_dir)


def healthy_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca.healthy_pca(*_imputed_and_members(spark, data_dir))


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca.pca_variance(*_imputed_and_members(spark, data_dir))


def global_pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca.global_pca_scores(standardize_profiles(spark, data_dir))


# --- cluster summaries (benchmark cohort as the stand-in labelling) ---------

def _healthy_scores_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.benchmark_labels(healthy_pca(spark, data_dir), tables.cohort_members(spark, data_dir))


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.silhouette(_healthy_scores_labelled(spark, data_dir), ["pc1", "pc2"])


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    z = profiles.complete_points(standardize_profiles(spark, data_dir))
    labelled = clusters.benchmark_labels(z, tables.cohort_members(spark, data_dir))
    return clusters.approx_silhouette(labelled, profiles.Z_FEATURES)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.healthy_centroids(*_imputed_and_members(spark, data_dir))


def cluster_ellipse(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.healthy_ellipses(*_imputed_and_members(spark, data_dir))


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.healthy_names(*_imputed_and_members(spark, data_dir))


# --- neighbours -------------------------------------------------------------

def _complete_z(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.complete_points(standardize_profiles(spark, data_dir))


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.nearest(_complete_z(spark, data_dir), profiles.Z_FEATURES, k=5)


def radius_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = neighbors.radius_pairs(_complete_z(spark, data_dir), profiles.Z_FEATURES, eps=1.5)
    return pairs.select("plant_id", F.col("_id").alias("inverter_id"), F.col("_nbr").alias("neighbor_id"),
                        "distance")


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = clusters.benchmark_labels(healthy_pca(spark, data_dir), tables.cohort_members(spark, data_dir),
                                         out="label")
    return neighbors.knn_vote(labelled, ["pc1", "pc2"], "label", k=5)


def knn_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.vote_accuracy(knn_predictions(spark, data_dir))


def knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.confusion(knn_predictions(spark, data_dir))


# --- density clustering -----------------------------------------------------

def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.dbscan(_complete_z(spark, data_dir), profiles.Z_FEATURES, eps=1.5, min_samples=3)


def fleet_dbscan_all_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _complete_z(spark, data_dir)
    labels = neighbors.dbscan(z, profiles.Z_FEATURES, eps=1.5, min_samples=3, keys=())
    return (labels.join(z.select("inverter_id", "plant_id"), "inverter_id", "inner")
            .select("inverter_id", "plant_id", "label", "role"))


def _anomaly_map(labels: DataFrame, scores: DataFrame, inv: DataFrame) -> DataFrame:
    return (labels.join(inv.select("inverter_id", "inverter_no"), "inverter_id", "left")
            .join(scores.select("inverter_id", "pc1", "pc2"), "inverter_id", "left")
            .select("plant_id", "inverter_id", "inverter_no", "label", "role", "pc1", "pc2"))


def anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomaly_map(dbscan_labels(spark, data_dir), global_pca_scores(spark, data_dir),
                        tables.inverters(spark, data_dir))


def _anomalous(labels: DataFrame, inv: DataFrame, plants_df: DataFrame) -> DataFrame:
    return (labels.filter(F.col("label") == -1)
            .join(inv.select("inverter_id", "inverter_no"), "inverter_id", "left")
            .join(plants_df.select("plant_id", "plant_code"), "plant_id", "left")
            .select("plant_id", "plant_code", "inverter_id", "inverter_no",
                    device_label("inverter_no").alias("device_label")))


def anomalous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomalous(dbscan_labels(spark, data_dir), tables.inverters(spark, data_dir),
                      tables.plants(spark, data_dir))


def dbscan_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole density-anomaly job from raw messages, writing its stage tables.

    Stages: clean telemetry -> profiles -> imputed profiles (written) ->
    standardized profiles -> density labels -> anomaly map (written); returns
    one summary row per plant read from the written map.
    """
    root = job_root(spark, "dbscan_anomalies", data_dir)
    members = tables.cohort_members(spark, data_dir)
    imputed = profiles.imputed_profiles(device_profiles(spark, data_dir), members)
    imputed.write.mode("overwrite").parquet(f"{root}/imputed_profiles")
    imputed = spark.read.parquet(f"{root}/imputed_profiles")
    z = profiles.complete_points(profiles.standardize_profiles(imputed))
    labels = neighbors.dbscan(z, profiles.Z_FEATURES, eps=1.5, min_samples=3)
    scores = pca.global_pca_scores(profiles.standardize_profiles(imputed))
    _anomaly_map(labels, scores, tables.inverters(spark, data_dir)).write.mode("overwrite").parquet(
        f"{root}/anomaly_map")
    amap = spark.read.parquet(f"{root}/anomaly_map")
    return clusters.density_summary(amap)


def anomaly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomalous inverters of every month, and since when each has been anomalous.

    A plant's month is treated as a plant of its own, so every month is profiled,
    imputed, standardized and clustered like a whole history, all months at once.
    """
    root = job_root(spark, "anomaly_history", data_dir)
    t = telemetry(spark, data_dir).withColumn("month", F.trunc("measured_on", "month"))
    by_month = profiles.device_profiles(t, keys=("plant_id", "month", "inverter_id"))
    part = F.xxhash64("plant_id", "month")
    by_month.withColumn("_part", part).write.mode("overwrite").parquet(f"{root}/profiles")
    stored = spark.read.parquet(f"{root}/profiles")
    parts = stored.select("_part", "plant_id", "month").distinct()
    members = (tables.cohort_members(spark, data_dir).join(parts, "plant_id", "inner")
               .select(F.col("_part").alias("plant_id"), "inverter_id", "cohort"))
    monthly = stored.drop("plant_id", "month").withColumnRenamed("_part", "plant_id")
    z = profiles.complete_points(profiles.standardize_profiles(profiles.imputed_profiles(monthly, members)))
    labels = (neighbors.dbscan(z, profiles.Z_FEATURES, eps=1.5, min_samples=3).withColumnRenamed("plant_id", "_part")
              .join(parts, "_part", "inner"))
    w = Window.partitionBy("plant_id", "inverter_id").orderBy("month")
    normal = F.count(F.when(F.col("label") != -1, 1)).over(w)
    run = Window.partitionBy("plant_id", "inverter_id", "_run")
    since = F.min(F.when(F.col("label") == -1, F.col("month"))).over(run)
    history = (labels.withColumn("_run", normal)
               .select("plant_id", "inverter_id", "month", "label", "role",
                       F.when(F.col("label") == -1, since).alias("anomalous_since")))
    history.write.mode("overwrite").parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


# --- conversion models ------------------------------------------------------

def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.features(telemetry(spark, data_dir))


def expected_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's AC power per inverter against what all earlier days let expect."""
    return regression.expected_power(regression_features(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.random_split(regression_features(spark, data_dir))


def _stored_split(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The 70/30 split written once, so every model reads the same stored rows."""
    path = f"{job_root(spark, job, data_dir)}/split"
    random_split(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.linear_predictions(_stored_split(spark, data_dir, "linear_regression"))


def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.tree_predictions(_stored_split(spark, data_dir, "tree_regression"),
                                       models=("tree",)).drop("model")


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.tree_predictions(_stored_split(spark, data_dir, "forest_regression"),
                                       models=("forest",)).drop("model")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.physics_metrics(regression_features(spark, data_dir))


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _stored_split(spark, data_dir, "compare_regressors")
    return regression.compare(split, regression.all_predictions(split))


def inverter_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.linear_fit(regression_features(spark, data_dir))


# --- performance over time --------------------------------------------------

def clipping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.clipping_hours(telemetry(spark, data_dir), tables.inverters(spark, data_dir))


def telemetry_by_inverter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean telemetry stored with all readings of an inverter in one place, for any number of analyses per inverter."""
    path = f"{job_root(spark, 'telemetry_by_inverter', data_dir)}/telemetry"
    buckets = store.bucket_count(spark, f"{data_dir}/readings.parquet")
    # Cleaning deals the inverters as the buckets do, so the rows are shuffled once for both.
    t = cleaning.clean_telemetry(tables.readings(spark, data_dir), partitions=buckets)
    return store.save_by_inverter(t, path, buckets)


def inverter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, means, conversion line and spread of every inverter, read from the table stored by inverter."""
    return performance.inverter_report(telemetry_by_inverter(spark, data_dir))


def inverter_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.inverter_degradation(telemetry(spark, data_dir), tables.cohort_members(spark, data_dir))
