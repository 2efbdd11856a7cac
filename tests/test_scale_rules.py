"""Rules that keep results right when data is large, repeated, constant, tied or interrupted."""

from __future__ import annotations

import os
import re
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from fleetspark.operators import (clusters, components, energy, explore, forecast, kmeans, neighbors, pca,
                                  regression, timeseries)
from fleetspark.plans import export_jobs, queries
from fleetspark.session import job_root


def test_a_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    ids = np.random.default_rng(0).permutation(1000).tolist()
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (2001, 2000), (3000, 3000)], "a long, b long")
    rounds = []
    real = components._small_star
    monkeypatch.setattr(components, "_small_star", lambda *a: rounds.append(1) or real(*a))
    got = {r.node: r.root for r in components.star_components(edges).collect()}
    assert got == {**{i: 0 for i in ids}, 2000: 2000, 2001: 2000}
    assert len(rounds) <= 12


def test_equal_points_are_neighbours_without_all_pairs(spark):
    pts = spark.range(30000).select(F.lit(1).alias("plant_id"), F.col("id").alias("inverter_id"),
                                    F.when(F.col("id") < 3, F.col("id") * 10.0).otherwise(0.0).alias("x"), F.lit(1.0).alias("y"))
    near = neighbors.nearest(pts, ["x", "y"], k=3)
    assert near.count() == 90000
    assert [(r["rank"], r.neighbor_id, r.distance) for r in near.filter("inverter_id = 29999").orderBy("rank").collect()] == [
        (1, 0, 0.0), (2, 3, 0.0), (3, 4, 0.0)]
    assert [(r["rank"], r.neighbor_id, r.distance) for r in near.filter("inverter_id = 1").orderBy("rank").collect()] == [
        (1, 1, 0.0), (2, 0, 10.0), (3, 2, 10.0)]
    labels = neighbors.dbscan(pts, ["x", "y"]).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in labels} == {0: 29998, -1: 2}


def test_crowded_cells_are_linked_by_inner_points(spark):
    # Each side is crowded. Its outermost points lie too far from those of the other side; only inner ones are near.
    outer = [(0.0, 0.5), (1.0, 0.0), (0.5, 1.0), (3.1, 0.5), (2.2, 1.0), (2.7, 0.0)]
    rows = [(plant, x, y) for plant, own in ((1, [*outer, (0.99, 0.5), (2.21, 0.5)]), (2, outer)) for x, y in own for _ in range(200)]
    pts = spark.createDataFrame([(plant, i, x, y) for i, (plant, x, y) in enumerate(rows)],
                                "plant_id long, inverter_id long, x double, y double")
    found = neighbors.dbscan(pts, ["x", "y"]).groupBy("plant_id", "label").count().collect()
    assert {(r.plant_id, r.label): r["count"] for r in found} == {(1, 0): 1600, (2, 0): 600, (2, 1): 600}


def test_copies_of_points_for_the_cells_around_are_not_broadcast(spark):
    cells = ["_cell0", "_cell1"]
    pts = spark.range(100).select(F.lit(1).alias("plant_id"), F.col("id").alias("_id"), F.col("id").alias("_cell_id"),
                                  *[F.col("id").alias(c) for c in cells], F.col("id").cast("double").alias("x"))
    near = neighbors._grid_candidates(pts, pts, ["x"], ["plant_id"])
    linked = neighbors._cell_pairs(pts.select("plant_id", "_cell_id", *cells), ["plant_id"], cells, 1.0, 1.4)
    for found, n in ((near, 298), (linked, 99)):
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == n


def _table(df):
    return sorted(map(str, df.collect()))


def test_neighbouring_doubles_split_into_two_leaves():
    low = 1.0 + 2 ** -52
    x, y = np.array([[low], [np.nextafter(low, 2)]]), np.array([1.0, 3.0])
    tree = regression.fit_tree(x, y)
    assert regression.predict_tree(tree, x).tolist() == [1.0, 3.0]


def test_model_fits_use_many_tasks(spark):
    days = spark.range(12 * 40).select((F.col("id") % 12).alias("plant_id"), F.date_add(
        F.lit("2022-01-01").cast("date"), (F.col("id") / 12).cast("int")).alias("period"), (F.col("id") % 7 + 2.0).alias("value"))
    fits = forecast.holt_winters(days, horizon=1)
    assert fits.select(F.spark_partition_id()).distinct().count() > 1
    pts = spark.range(60).select((F.col("id") % 2).alias("plant_id"), F.col("id").alias("inverter_id"),
                                 F.sin("id").alias("pc1"), F.cos(F.col("id") * 3).alias("pc2"))
    runs = kmeans.kmeans(pts, ks=(2, 3, 4))
    assert runs.select(F.spark_partition_id()).distinct().count() > 1


def test_regressors_are_fitted_once(spark, sf001):
    result = queries.compare_regressors(spark, sf001)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FlatMapGroupsInPandas") == 1


@pytest.mark.parametrize("query", [queries.histogram, queries.box_stats, queries.random_split], ids=lambda q: q.__name__)
def test_per_inverter_queries_shuffle_the_messages_once(spark, sf001, query):
    result = query(spark, sf001)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?<!Reused)Exchange hashpartitioning", plan)) == 1


def test_constants_have_no_correlation_and_no_fit(spark):
    t = spark.range(40000).select(F.lit(1).alias("plant_id"), (F.col("id") % 200).alias("inverter_id"),
                                  F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("measured_on"),
                                  F.rand(1).alias("dc_current"), (F.col("id") % 200 * 0.1 + 600.1).alias("dc_voltage"),
                                  F.rand(2).alias("ac_power")).repartition(37)
    r = explore.channel_correlation(t)
    assert r.filter("r is not null and (x = 'dc_voltage' or y = 'dc_voltage')").count() == 0
    assert r.filter("r is not null").count() == 200
    rows = t.withColumn("label", F.col("ac_power"))
    assert regression.linear_fit(rows).filter("coef_current is not null or r2 is not null").count() == 0
    flat = t.select("inverter_id", F.col("dc_voltage").alias("actual"), F.col("ac_power").alias("predicted"))
    assert regression.fit_metrics(flat, ["inverter_id"]).filter("r2 is not null").count() == 0
    marked = t.withColumn("cluster", F.col("inverter_id"))
    assert clusters.confidence_ellipse(marked, "dc_voltage", "ac_power").count() == 0


def test_tied_loadings_take_the_first_sign():
    for signs in np.array(np.meshgrid(*[[-1, 1]] * 4)).reshape(4, -1).T:
        points = np.stack([signs, -signs]) * (1 + 1e-16)
        vector = np.linalg.eigh(np.cov(points.T, bias=True))[1][:, -1:]
        assert np.allclose(pca.orient(vector)[:, 0], signs * signs[0] / 2)


def test_no_energy_means_no_capacity_gap(spark):
    none = spark.createDataFrame([], "energy_mwh double, benchmark_energy_mwh double")
    size = spark.range(1).select(F.lit(24).cast("long").alias("fleet_size"))
    assert energy.capacity_gap_from_daily(none, size, keys=()).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_slices_and_outages_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(queries.period_slice(spark, folder), timeseries.PERIOD_SLICE_SQL, folder, ["plant_id", "period"])
    assert_same(queries.outage_periods(spark, folder), timeseries.OUTAGE_PERIODS_SQL, folder, ["plant_id", "start_day"])


def test_monthly_history_precedes_the_outlook(spark, sf001, monkeypatch):
    # Two and a half years of made-up monthly totals for one plant, five months for another.
    months = spark.range(35).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("plant_id"), F.last_day(F.add_months(
        F.lit("2021-01-01").cast("date"), F.col("id").cast("int"))).alias("period"), (F.col("id") % 12 + 20.0).alias("value"))
    months = months.filter("plant_id = 1 or period > '2023-06-30'")
    monkeypatch.setattr(timeseries, "monthly_totals", lambda series: months)
    got = queries.monthly_outlook_history(spark, sf001).collect()
    assert len(got) == len({(r.plant_id, r.period) for r in got})
    assert [sum(r.plant_id == p and r.actual is not None for r in got) for p in (1, 2)] == [35, 5]
    ahead = [r for r in got if r.forecast is not None]
    assert {r.plant_id for r in ahead} == {1} and {r.period.year for r in ahead} == {2024} and len(ahead) == 12
    assert all(r.actual is None for r in ahead)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inverter_losses_match_sql_and_add_up(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(queries.inverter_losses(spark, folder), energy.INVERTER_LOSSES_SQL, folder, ["inverter_id"])


def test_expected_power_uses_earlier_days_only(spark, sf001):
    rows = queries.regression_features(spark, sf001).toPandas()
    days = rows.groupby("inverter_id").measured_on.agg(lambda t: t.dt.date.nunique())
    rows = rows[rows.inverter_id.isin(days.sort_values(ascending=False).index[:20])].copy()
    frame = spark.createDataFrame(rows[["plant_id", "inverter_id", "measured_on", "dc_current", "dc_voltage", "label"]]).withColumn(
        "measured_on", F.col("measured_on").cast("timestamp_ntz"))
    got = {(r.inverter_id, r.day): r for r in regression.expected_power(frame).collect()}
    rows["day"] = rows.measured_on.dt.date
    checked = 0
    for (inverter, day), g in rows.groupby(["inverter_id", "day"]):
        r, past = got.pop((inverter, day)), rows[(rows.inverter_id == inverter) & (rows.day < day)]
        assert (r.n_train, r.n) == (len(past), len(g)) and r.actual_kw == pytest.approx(g.label.mean())
        x = lambda d: np.column_stack([np.ones(len(d)), d.dc_current, d.dc_voltage])
        if len(past) < 3:
            assert r.expected_kw is None and r.rmse_kw is None
        elif r.expected_kw is not None:
            model = x(g) @ np.linalg.lstsq(x(past), past.label.to_numpy(), rcond=None)[0]
            assert r.expected_kw == pytest.approx(model.mean(), rel=1e-5, abs=1e-5)
            assert r.rmse_kw == pytest.approx(np.sqrt(((g.label - model) ** 2).mean()), rel=1e-4, abs=1e-4)
            checked += 1
    assert not got and checked > 5


def test_anomaly_history_of_single_months_equals_the_whole(spark, sf001):
    history = queries.anomaly_history(spark, sf001).toPandas()
    months = queries.clean_telemetry(spark, sf001).groupBy("plant_id").agg(
        F.countDistinct(F.trunc("measured_on", "month")).alias("n")).toPandas()
    single = set(months[months.n == 1].plant_id)
    whole = queries.dbscan_labels(spark, sf001).toPandas()
    key = lambda d: sorted(d[d.plant_id.isin(single)][["plant_id", "inverter_id", "label", "role"]].itertuples(index=False, name=None))
    assert key(history) == key(whole)
    for _, g in history.sort_values("month").groupby("inverter_id"):
        since = None
        for r in g.itertuples():
            since = (since or r.month) if r.label == -1 else None
            assert r.anomalous_since == since


def test_onboarding_adds_only_missing_readings(spark, sf001):
    fleet = queries.clean_telemetry(spark, sf001).select("inverter_id", "measured_on", "ac_power")
    got = export_jobs.onboard_export(spark, sf001)
    assert got.groupBy("inverter_id", "measured_on").count().filter("count > 1").count() == 0
    assert fleet.exceptAll(got.select(*fleet.columns)).count() == 0
    plain = export_jobs.load(spark, sf001)
    plant = got.filter(F.col("plant_id") == queries.tables.plants(spark, sf001).filter("plant_code = 'PV-FX24'").first().plant_id)
    assert plant.select("measured_on").distinct().count() >= plain.select("measured_on").distinct().count()
    assert plant.select("inverter_id").distinct().count() == plain.select("inverter_no").distinct().count()
