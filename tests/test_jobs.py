"""Whole jobs and their written tables, held against their parts or plain numpy."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from fleetspark.operators import forecast, timeseries
from fleetspark.plans import diagnosis, export_jobs, queries
from fleetspark.session import job_root


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_short_term_forecast_and_its_tables(spark):
    folder = os.path.join(data_root(), "sf0.1")  # smaller folders hold no series long enough to train on
    got = queries.short_term_forecast(spark, folder).toPandas()
    series = queries.daily_energy_series(spark, folder).toPandas()
    root = job_root(spark, "short_term_forecast", folder)
    metrics = rows(spark.read.parquet(f"{root}/metrics"), "plant_id")
    recent = spark.read.parquet(f"{root}/recent_train").toPandas()
    assert got.forecast.notna().any()
    for plant, s in series.sort_values("period").groupby("plant_id"):
        g = got[got.plant_id == plant].sort_values("period")
        train, test = s.iloc[:-30], s.iloc[-30:]
        assert g.period.tolist() == test.period.tolist() and np.allclose(g.actual, test.value)
        assert g.forecast.isna().all() == (len(train) < 14)
        assert sorted(recent[recent.plant_id == plant].period) == train.period.tolist()[-90:]
        if len(train) >= 14:
            error = (g.actual - g.forecast).abs()
            assert metrics[plant,].mae == pytest.approx(error.mean())
            assert metrics[plant,].rmse == pytest.approx(np.sqrt((error ** 2).mean()))


def test_fixed_forecast_is_the_recursion(spark, sf01):
    got = queries.holt_winters_fixed(spark, sf01).toPandas()
    series = queries.daily_energy_series(spark, sf01).toPandas().sort_values("period")
    plants = 0
    for plant, s in series.groupby("plant_id"):
        g = got[got.plant_id == plant].sort_values("horizon")
        assert len(g) == (30 if len(s) >= 14 else 0)
        if len(g):
            assert np.allclose(g.forecast, forecast.forecast_series([s.value.to_numpy()], 7, 30, False)[0]["forecast"])
            plants += 1
    assert plants


def test_outlook_marks_peak_and_trough(spark):
    months = spark.range(36).select(F.lit(1).alias("plant_id"), F.last_day(F.add_months(
        F.lit("2021-01-01").cast("date"), F.col("id").cast("int"))).alias("period"),
        (20 + 5 * F.cos((F.col("id") - 6) * np.pi / 6)).alias("value"))
    got = sorted(forecast.outlook(months).collect(), key=lambda r: r.period)
    assert [r.period.month for r in got] == list(range(1, 13)) and {r.period.year for r in got} == {2024}
    assert [r.month_label for r in got if r.is_peak] == ["July 2024"]
    assert [r.month_label for r in got if r.is_trough] == ["January 2024"]


def test_export_forecast_and_its_tables(spark, sf01):
    got = export_jobs.export_forecast(spark, sf01).toPandas().sort_values("period")
    series = export_jobs.export_daily_series(spark, sf01).toPandas().sort_values("period")
    assert got.period.tolist() == series.period.tolist()[-30:]
    root = job_root(spark, "export_forecast", sf01)
    metrics = spark.read.parquet(f"{root}/metrics").first()
    if got.forecast.notna().all() and len(got):
        assert metrics.mae == pytest.approx((got.actual - got.forecast).abs().mean())
    assert set(spark.read.parquet(f"{root}/outlook").columns) == {"period", "forecast", "is_peak", "is_trough", "month_label"}


def test_power_regression_metrics_follow_its_predictions(spark, sf01):
    got = rows(export_jobs.power_regression(spark, sf01), "model")
    preds = spark.read.parquet(f"{job_root(spark, 'power_regression', sf01)}/predictions").toPandas()
    assert {m for m, in got} == {"linear", "tree", "forest"}
    for (model,), r in got.items():
        p = preds[preds.model == model]
        assert np.allclose(p.residual, p.label - p.prediction) and r.n_test == len(p)
        assert r.n_test == -(-3 * (r.n_test + r.n_train) // 10)
        assert r.rmse == pytest.approx(np.sqrt((p.residual ** 2).mean()))
        assert r.r2 == pytest.approx(1 - (p.residual ** 2).sum() / ((p.label - p.label.mean()) ** 2).sum())


def test_least_squares_per_inverter(spark, sf001):
    data = queries.regression_features(spark, sf001).toPandas()
    fits = rows(queries.inverter_linear_fit(spark, sf001), "inverter_id")
    assert fits.keys() == {(i,) for i in data.inverter_id.unique()}
    solved = 0
    for (inverter,), r in fits.items():
        g = data[data.inverter_id == inverter]
        if r.coef_current is not None:
            x = np.column_stack([np.ones(len(g)), g.dc_current, g.dc_voltage])
            model = x @ np.linalg.lstsq(x, g.label.to_numpy(), rcond=None)[0]
            assert np.allclose(x @ [r.intercept, r.coef_current, r.coef_voltage], model, atol=1e-5)
            solved += 1
    assert solved


def test_model_queries_agree_with_their_comparison(spark, sf001):
    compared = queries.compare_regressors(spark, sf001).toPandas()
    for name in ("linear", "tree", "forest"):
        p = getattr(queries, f"{name}_regression")(spark, sf001).toPandas()
        rmse = p[p.prediction.notna()].groupby("inverter_id").apply(lambda g: np.sqrt(((g.label - g.prediction) ** 2).mean()),
                                                                    include_groups=False)
        own = compared[(compared.model == name)].set_index("inverter_id").rmse.dropna()
        assert len(own) == len(rmse) and np.allclose(own.sort_index(), rmse.sort_index(), atol=1e-9)


def test_neighbour_votes_add_up(spark, sf001):
    votes = queries.knn_predictions(spark, sf001).toPandas()
    accuracy, confusion = rows(queries.knn_accuracy(spark, sf001), "plant_id"), queries.knn_confusion(spark, sf001).toPandas()
    assert accuracy.keys() == {(p,) for p in votes.plant_id.unique()}
    for plant, g in votes.groupby("plant_id"):
        right = int((g.label == g.predicted).sum())
        assert (accuracy[plant,].n, accuracy[plant,].correct) == (len(g), right)
        cells = confusion[confusion.plant_id == plant]
        assert len(cells) == 4 and cells["count"].sum() == len(g)
        assert cells[cells.label == cells.predicted]["count"].sum() == right


def test_fleet_neighbours_match_brute_force(spark, sf001):
    z = queries.standardize_profiles(spark, sf001).toPandas().dropna(
        subset=["z_ac_power", "z_dc_current", "z_dc_voltage", "z_efficiency"]).set_index("inverter_id")
    x = z[["z_ac_power", "z_dc_current", "z_dc_voltage", "z_efficiency"]]
    got = diagnosis.approx_nearest_neighbors(spark, sf001).toPandas()
    assert len(got) == len(x) * min(5, len(x))
    for inverter, g in got.groupby("inverter_id"):
        d = np.sqrt(((x - x.loc[inverter]) ** 2).sum(axis=1))
        assert np.allclose(g.sort_values("rank").distance, np.sort(d)[:5], atol=1e-7)
        assert np.allclose(g.distance, d.loc[g.neighbor_id], atol=1e-7)


def test_anomalies_are_listed_counted_and_mapped(spark, sf001):
    labels = queries.dbscan_labels(spark, sf001).toPandas()
    noise = labels[labels.label == -1]
    listed = queries.anomalous_devices(spark, sf001).toPandas()
    assert sorted(listed.inverter_id) == sorted(noise.inverter_id)
    assert (listed.device_label == [f"Inv {n:02d}" for n in listed.inverter_no]).all()
    counts = rows(queries.dbscan_anomalies(spark, sf001), "plant_id")
    root = job_root(spark, "dbscan_anomalies", sf001)
    assert spark.read.parquet(f"{root}/anomaly_map").count() == len(labels)
    assert spark.read.parquet(f"{root}/imputed_profiles").count() >= len(labels)
    for plant, g in labels.groupby("plant_id"):
        r = counts[plant,]
        assert r.n_core + r.n_border + r.n_noise == r.n_points == len(g)
        assert (r.n_noise, r.n_clusters) == ((g.label == -1).sum(), g[g.label >= 0].label.nunique())


def test_cluster_jobs_describe_the_same_clusters(spark, sf001):
    runs = diagnosis.kmeans_init_compare(spark, sf001).toPandas()
    chosen = diagnosis.kmeans_clusters(spark, sf001).toPandas()
    best = runs[runs.init == "k-means++"].set_index("plant_id").inertia
    assert set(runs.init) == {"k-means++", "random"} and set(best.index) == set(chosen.plant_id)
    for plant, g in chosen.groupby("plant_id"):
        centre = g.groupby("cluster")[["pc1", "pc2"]].transform("mean")
        assert best[plant] == pytest.approx(((g[["pc1", "pc2"]] - centre) ** 2).sum().sum(), abs=1e-9)
    summary = diagnosis.cluster_profile_summary(spark, sf001).toPandas()
    assert set(zip(summary.plant_id, summary.cluster)) == set(zip(chosen.plant_id, chosen.cluster))
    check = diagnosis.knn_boundary_check(spark, sf001)
    assert {r.plant_id for r in check.collect()} == set(chosen.plant_id)


def test_stored_export_equals_the_loaded_one(spark, sf001):
    stored = export_jobs.ingest_plant_export(spark, sf001)
    assert stored.exceptAll(export_jobs.load(spark, sf001).select(*stored.columns)).count() == 0
    series = export_jobs.export_daily_series(spark, sf001).toPandas().sort_values("period")
    assert (series.period.diff().dropna().map(lambda d: d.days) == 1).all() and (series.value > 0).all()
    assert timeseries.recent_history(export_jobs.export_daily_series(spark, sf001).withColumn("p", F.lit(1)), ("p",), 5).count() == min(5, len(series))
