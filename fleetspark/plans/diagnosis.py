"""Clustering, diagnosis and the scheduled plant health run.

These jobs chain the fleet operators: healthy principal component scores feed
K-Means; the clusters are checked by a nearest-neighbour vote, summarised by
centroids, ellipses and efficiency names, and set beside the density
anomalies. Every stage is written under the job folder. ``plant_health_report``
marks each completed stage, so a run stopped midway resumes after the last
completed stage, and a rerun on unchanged input rewrites nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import (
    clusters, energy, forecast, kmeans, neighbors, pca, profiles, timeseries, upsert)
from fleetspark.operators.cleaning import clean_telemetry
from fleetspark.session import input_state, job_root
from fleetspark.sources import tables

SWEEP_KS = tuple(range(2, 11))
PROFILE_K = 3


def _store(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _healthy_scores(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    from fleetspark.plans import queries
    return _store(spark, queries.healthy_pca(spark, data_dir), f"{root}/healthy_scores")


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: three clusters of the healthy scores, best of 20 seeded restarts."""
    root = job_root(spark, "kmeans_clusters", data_dir)
    pts = _healthy_scores(spark, data_dir, root)
    runs = kmeans.kmeans(pts, ks=(PROFILE_K,))
    return (pts.join(runs, ["plant_id", "inverter_id"], "inner")
            .select("plant_id", "inverter_id", "pc1", "pc2", "cluster", "inertia"))


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and k = 2..10: inertia (for the elbow) and silhouette of the best run."""
    root = job_root(spark, "kmeans_sweep", data_dir)
    pts = _healthy_scores(spark, data_dir, root)
    runs = _store(spark, kmeans.kmeans(pts, ks=SWEEP_KS), f"{root}/runs")
    return kmeans.run_quality(pts, runs).select("plant_id", "k", "n_points", "inertia", "silhouette", "n_iter")


def kmeans_init_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: k = 3 from careful seeding and from random starts, by inertia, silhouette and centres."""
    root = job_root(spark, "kmeans_init_compare", data_dir)
    pts = _healthy_scores(spark, data_dir, root)
    runs = _store(spark, kmeans.kmeans(pts, ks=(PROFILE_K,), inits=("k-means++", "random")), f"{root}/runs")
    return kmeans.run_quality(pts, runs).select("plant_id", "init", "inertia", "silhouette", "centres", "n_iter")


def _profile_labels(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    pts = _healthy_scores(spark, data_dir, root)
    runs = kmeans.kmeans(pts, ks=(PROFILE_K,)).select("plant_id", "inverter_id", "cluster")
    return _store(spark, pts.join(runs, ["plant_id", "inverter_id"], "inner"), f"{root}/clusters")


def _cluster_report(imputed: DataFrame, labels: DataFrame) -> DataFrame:
    lab = imputed.join(labels.select("plant_id", "inverter_id", "cluster"), ["plant_id", "inverter_id"], "inner")
    cents = clusters.centroids(lab)
    ell = clusters.confidence_ellipse(lab)
    names = clusters.efficiency_names(cents).drop("efficiency_pct")
    return (cents.join(names, ["plant_id", "cluster"], "left").join(ell, ["plant_id", "cluster"], "left")
            .select("plant_id", "cluster", "profile_name", "n_inverters", "ac_power_kw", "efficiency_pct",
                    "centre_x", "centre_y", "r", "radius_x", "radius_y", "scale_x", "scale_y"))


def cluster_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and K-Means cluster: centroid, 1.5-sigma ellipse and efficiency name, as one table."""
    from fleetspark.plans import queries
    root = job_root(spark, "cluster_profile_summary", data_dir)
    labels = _profile_labels(spark, data_dir, root)
    return _store(spark, _cluster_report(queries.imputed_profiles(spark, data_dir), labels), f"{root}/report")


def _boundary(labels: DataFrame) -> DataFrame:
    pred = neighbors.knn_vote(labels.withColumnRenamed("cluster", "label"), ["pc1", "pc2"], "label", k=5)
    acc = clusters.vote_accuracy(pred)
    conf = (clusters.confusion(pred, labels=tuple(range(PROFILE_K)))
            .groupBy("plant_id")
            .agg(F.sort_array(F.collect_list(F.struct("label", "predicted", "count"))).alias("confusion")))
    return acc.join(conf, "plant_id", "left")


def knn_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: in-sample five-nearest-neighbour accuracy of the K-Means labels and the confusion matrix."""
    root = job_root(spark, "knn_boundary_check", data_dir)
    return _boundary(_profile_labels(spark, data_dir, root))


def approx_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide five nearest standardized profiles of every inverter (the grid search is exact)."""
    from fleetspark.plans import queries
    z = profiles.complete_points(queries.standardize_profiles(spark, data_dir))
    return neighbors.nearest(z, profiles.Z_FEATURES, k=5, keys=()).select(
        "inverter_id", "rank", "neighbor_id", "distance")


def fleet_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: profiles, imputation, PCA, K-Means checked by neighbours, ellipses and anomalies."""
    from fleetspark.plans import queries
    root = job_root(spark, "fleet_diagnosis", data_dir)
    members = tables.cohort_members(spark, data_dir)
    imputed = _store(spark, queries.imputed_profiles(spark, data_dir), f"{root}/imputed_profiles")
    z = _store(spark, profiles.standardize_profiles(imputed), f"{root}/standardized")
    variance = _store(spark, pca.pca_variance(imputed, members), f"{root}/pca_variance")
    labels = _profile_labels(spark, data_dir, root)
    report = _store(spark, _cluster_report(imputed, labels), f"{root}/cluster_report")
    check = _store(spark, _boundary(labels), f"{root}/knn_check")
    dens = _store(spark, neighbors.dbscan(profiles.complete_points(z), profiles.Z_FEATURES), f"{root}/dbscan")
    inv = tables.inverters(spark, data_dir).select("inverter_id", "inverter_no")
    anomalies = (dens.filter(F.col("label") == -1).join(inv, "inverter_id", "left")
                 .groupBy("plant_id").agg(F.count(F.lit(1)).alias("n_anomalies"),
                                          F.sort_array(F.collect_list("inverter_no")).alias("anomalous_inverters")))
    two = variance.filter(F.col("component") == 2).select("plant_id", F.col("cumulative").alias("pc12_variance"))
    clusters_per_plant = report.groupBy("plant_id").agg(
        F.count(F.lit(1)).alias("n_clusters"),
        F.max_by("cluster", "efficiency_pct").alias("high_efficiency_cluster"),
        F.count("r").alias("n_ellipses"))
    base = imputed.groupBy("plant_id").agg(F.count(F.lit(1)).alias("n_inverters"),
                                           F.count(F.when(F.col("imputed"), 1)).alias("n_imputed"))
    out = (base.join(tables.plants(spark, data_dir).select("plant_id", "plant_code"), "plant_id", "left")
           .join(two, "plant_id", "left").join(clusters_per_plant, "plant_id", "left")
           .join(check.select("plant_id", F.col("accuracy").alias("knn_accuracy")), "plant_id", "left")
           .join(anomalies, "plant_id", "left")
           .withColumn("n_anomalies", F.coalesce(F.col("n_anomalies"), F.lit(0)).cast("long")))
    return _store(spark, out, f"{root}/diagnosis")


# --- the scheduled health run ------------------------------------------------

def _stage(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stage's table, built and marked complete only if no completed copy exists."""
    path = f"{root}/{name}"
    if not upsert._exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def plant_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health and energy row per plant, from the raw messages, through resumable stages.

    Stages belong to one state of the input: an interrupted run goes on where it
    stopped, and new messages start a new set of stages.
    """
    state = input_state(spark, *(f"{data_dir}/{t}.parquet" for t in ("readings", "cohort_members", "inverters", "plants")))
    root = f"{job_root(spark, 'plant_health_report', data_dir)}/{state}"
    members = tables.cohort_members(spark, data_dir)
    t = _stage(spark, root, "telemetry", lambda: clean_telemetry(tables.readings(spark, data_dir)))
    prof = _stage(spark, root, "device_profiles", lambda: profiles.device_profiles(t))
    imputed = _stage(spark, root, "imputed_profiles", lambda: profiles.imputed_profiles(prof, members))
    z = profiles.complete_points(profiles.standardize_profiles(imputed))
    dens = _stage(spark, root, "dbscan_labels", lambda: neighbors.dbscan(z, profiles.Z_FEATURES))
    power = _stage(spark, root, "plant_power", lambda: energy.power_by_timestamp(energy.annotate_cohorts(t, members)))
    daily = _stage(spark, root, "daily_energy", lambda: energy.daily_energy_from_power(power))
    series = _stage(spark, root, "daily_series", lambda: timeseries.daily_series(daily))
    split = _stage(spark, root, "holdout_split", lambda: timeseries.holdout_split(series, n_test=30))
    _stage(spark, root, "short_term_forecast", lambda: forecast.holdout_forecast(split, n_test=30))
    monthly = _stage(spark, root, "monthly_energy", lambda: timeseries.monthly_totals(series))
    _stage(spark, root, "monthly_outlook", lambda: forecast.outlook(monthly))
    size = tables.inverters(spark, data_dir).groupBy("plant_id").agg(F.count(F.lit(1)).alias("fleet_size"))
    gap = _stage(spark, root, "capacity_gap", lambda: energy.capacity_gap_from_daily(daily, size))

    def report() -> DataFrame:
        plants_with_rows = t.select("plant_id").distinct()
        n_inv = prof.groupBy("plant_id").agg(F.count(F.lit(1)).alias("n_inverters"))
        n_anom = dens.groupBy("plant_id").agg(F.count(F.when(F.col("label") == -1, 1)).alias("n_anomalies"))
        days = series.groupBy("plant_id").agg(F.count(F.lit(1)).alias("series_days"),
                                              F.count(F.when(F.col("is_interpolated"), 1)).alias("interpolated_days"))
        zero = F.lit(0).cast("long")
        return (plants_with_rows.join(tables.plants(spark, data_dir).select("plant_id", "plant_code"), "plant_id", "left")
                .join(n_inv, "plant_id", "left").join(n_anom, "plant_id", "left")
                .join(gap.select("plant_id", "actual_mwh", "potential_mwh", "loss_pct"), "plant_id", "left")
                .join(days, "plant_id", "left")
                .select("plant_id", "plant_code", F.coalesce("n_inverters", zero).alias("n_inverters"),
                        F.coalesce("n_anomalies", zero).alias("n_anomalies"), "actual_mwh", "potential_mwh",
                        "loss_pct", F.coalesce("series_days", zero).alias("series_days"),
                        F.coalesce("interpolated_days", zero).alias("interpolated_days")))

    return _stage(spark, root, "report", report)
