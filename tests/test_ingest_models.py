"""Ingest, upsert, incremental energy, regression models, forecasts and the wide export."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from fleetspark.operators import energy, forecast, regression, upsert
from fleetspark.plans import export_jobs, queries
from fleetspark.sources import export


def test_regression_metrics_example(spark):
    rows = spark.createDataFrame([(1, 1, a, p) for a, p in [(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)]],
                                 "plant_id long, inverter_id long, actual double, predicted double")
    r = regression.fit_metrics(rows, ["plant_id", "inverter_id"]).collect()[0]
    assert (r.r2, r.mae, r.rmse) == pytest.approx((-0.5, 1.0, 1.0))


def test_split_counts_and_repeatability(spark, sf001):
    split = queries.random_split(spark, sf001)
    counts = split.groupBy("inverter_id").pivot("split", ["train", "test"]).count().fillna(0).collect()
    for r in counts:
        assert r.test == math.ceil(0.3 * (r.test + r.train))
    again = queries.random_split(spark, sf001).repartition(7)
    key = ["inverter_id", "measured_on"]
    assert split.select(*key, "split").exceptAll(again.select(*key, "split")).count() == 0


def test_linear_and_tree_models(spark, sf001):
    root = queries.job_root(spark, "model_checks", sf001)
    queries.random_split(spark, sf001).write.mode("overwrite").parquet(f"{root}/split")
    split = spark.read.parquet(f"{root}/split")
    pdf = split.toPandas()
    lin = regression.linear_predictions(split).toPandas().set_index(["inverter_id", "measured_on"])
    trees = regression.tree_predictions(split).toPandas()
    for inv, g in pdf.groupby("inverter_id"):
        train, test = g[g.split == "train"], g[g.split == "test"]
        x = np.column_stack([np.ones(len(train)), train.dc_current, train.dc_voltage])
        if len(train) >= 3 and np.linalg.matrix_rank(x) == 3 and len(test):
            beta = np.linalg.lstsq(x, train.label.to_numpy(), rcond=None)[0]
            exp = beta[0] + beta[1] * test.dc_current.to_numpy() + beta[2] * test.dc_voltage.to_numpy()
            got = lin.loc[[(inv, t) for t in test.measured_on], "prediction"].to_numpy()
            assert np.allclose(got, exp, rtol=1e-6, atol=1e-6)
        if len(train) and len(test):
            t = trees[trees.inverter_id == inv]
            tree, forest = t[t.model == "tree"], t[t.model == "forest"]
            assert tree.prediction.nunique() <= 64
            lo, hi = train.label.min(), train.label.max()
            assert forest.prediction.between(lo - 1e-9, hi + 1e-9).all()
            xs = train[list(regression.TREE_FEATURES)].to_numpy(float)
            fitted = regression.predict_tree(regression.fit_tree(xs, train.label.to_numpy(float)), xs)
            sse = ((train.label - fitted) ** 2).sum()
            assert sse <= ((train.label - train.label.mean()) ** 2).sum() + 1e-9


def test_inverter_linear_fit_degenerate_cases(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1.0, 500.0, 1.0), (1, 1, 2.0, 500.0, 2.0), (1, 1, 3.0, 500.0, 3.0),
         (1, 2, 1.0, 100.0, 1.0), (1, 2, 2.0, 200.0, 2.0),
         (1, 3, 1.0, 10.0, 3.0), (1, 3, 2.0, 30.0, 5.0), (1, 3, 3.0, 20.0, 7.0), (1, 3, 4.0, 50.0, 9.5)],
        "plant_id long, inverter_id long, dc_current double, dc_voltage double, label double")
    fits = {r.inverter_id: r for r in regression.linear_fit(rows).collect()}
    assert fits[1].intercept is None and fits[2].coef_current is None
    x = np.array([[1, 1, 10], [1, 2, 30], [1, 3, 20], [1, 4, 50]], float)
    beta = np.linalg.lstsq(x, np.array([3, 5, 7, 9.5]), rcond=None)[0]
    assert (fits[3].intercept, fits[3].coef_current, fits[3].coef_voltage) == pytest.approx(tuple(beta))


def test_holt_winters_worked_example():
    r = forecast.forecast_series([np.array([10, 14, 12, 16, 14, 18.0])], 2, 3, fitted=False)[0]
    assert r["forecast"] == pytest.approx([15.484104, 19.742615, 17.200634], abs=1e-6)


def test_holt_winters_fit_not_worse_than_grid():
    rng = np.random.default_rng(3)
    t = np.arange(60)
    y = 10 + 0.05 * t + 2 * np.sin(2 * np.pi * t / 7) + rng.normal(0, 0.3, len(t))
    alpha, beta, gamma = forecast.fit([y], 7)[0, :3]
    sse = lambda theta: float(forecast.smooth([y], 7, np.array([[theta]]))[0][0, 0])
    l0, b0, s0 = forecast.classic_start(y, 7)
    best = min(sse([a, b, g, l0, b0, *s0]) for a in forecast.GRID for b in forecast.GRID for g in forecast.GRID
               if b <= a + 1e-12 and g <= 1 - a + 1e-12)
    assert sse(forecast.fit([y], 7)[0]) <= best + 1e-9
    assert 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha + 1e-12


def test_series_fitted_together_are_fitted_as_if_alone():
    rng = np.random.default_rng(4)
    ys = [rng.normal(10, 1, n) + np.arange(n) % 7 for n in (40, 14, 90, 15, 90)] + [np.full(30, 5.0)]
    together = forecast.forecast_series(ys, 7, 5, fitted=True)
    for y, r in zip(ys, together):
        alone = forecast.forecast_series([y], 7, 5, fitted=True)[0]
        assert alone["sse"] == r["sse"] and alone["forecast"].tolist() == r["forecast"].tolist()


def test_one_step_errors_follow_the_recursion():
    rng = np.random.default_rng(6)
    y, (a, b, g) = rng.normal(10, 2, 25), (0.4, 0.2, 0.3)
    l, d, season = forecast.classic_start(y, 3)
    season, total = season.tolist(), 0.0
    for v in y:
        s = season.pop(0)
        total += (v - l - d - s) ** 2
        new = a * (v - s) + (1 - a) * (l + d)
        season.append(g * (v - l - d) + (1 - g) * s)
        l, d = new, b * (new - l) + (1 - b) * d
    start = forecast.classic_start(y, 3)
    sse, level, trend, _ = forecast.smooth([y], 3, np.array([[[a, b, g, start[0], start[1], *start[2]]]]))
    assert (sse[0, 0], level[0, 0], trend[0, 0]) == pytest.approx((total, l, d))


def test_errors_by_days_ahead(spark):
    rng = np.random.default_rng(8)
    values = {1: rng.normal(5, 1, 22), 2: rng.normal(5, 1, 14), 3: np.arange(60) % 7 + 2.0}
    rows = [(p, dt.date(2022, 1, 1) + dt.timedelta(days=i), float(v)) for p, y in values.items() for i, v in enumerate(y)]
    got = forecast.error_by_horizon(spark.createDataFrame(rows, "plant_id long, period date, value double")).collect()
    by = {(r.plant_id, r.horizon): r for r in got}
    # Starts after days 14 and 21 of 22; none where no day follows.
    assert {h: by[1, h].n for p, h in by if p == 1} == {1: 2, **dict.fromkeys(range(2, 9), 1)}
    assert not any(p == 2 for p, _ in by) and {h for p, h in by if p == 3} == set(range(1, 31))
    y = values[1]
    assert by[1, 1].naive_mae == pytest.approx((abs(y[14] - y[7]) + abs(y[21] - y[14])) / 2)
    assert by[1, 8].naive_mae == pytest.approx(abs(y[21] - y[7]))
    fits = [forecast.forecast_series([y[:s]], 7, 30, True)[0]["forecast"] for s in (14, 21)]
    assert by[1, 1].fitted_mae == pytest.approx((abs(y[14] - fits[0][0]) + abs(y[21] - fits[1][0])) / 2)
    assert all(by[3, h].naive_mae == 0 and by[3, h].fitted_mae < 1e-6 for h in range(1, 31))


def test_export_loader_rules(spark):
    # Made-up wide rows: a repeated stamp, a 'T' stamp, unparsable stamps and bad values.
    wide = spark.createDataFrame(
        [("2021-01-01 10:00:00", 1.0, 600.0, float("nan"), 5.0),
         ("2021-01-01 10:00:00", 2.0, None, 3.0, 7.0),
         ("2021-01-01T10:05:00", -1.0, 6553.5, 9999.0, 1.0),
         ("#N/A", 1.0, 1.0, 1.0, 1.0), ("", 1.0, 1.0, 1.0, 1.0)],
        "measured_on string, inv_01_dc_current_inv_1 double, inv_01_dc_voltage_inv_2 double, "
        "inv_01_ac_power_inv_3 double, inv_02_ac_power_inv_4 double")
    rows = {(r.measured_on, r.inverter_no): r for r in export.long_export(wide).collect()}
    assert len(rows) == 4
    a = rows[(dt.datetime(2021, 1, 1, 10, 0), 1)]
    assert (a.dc_current, a.dc_voltage, a.ac_power) == (2.0, 600.0, 3.0)
    b = rows[(dt.datetime(2021, 1, 1, 10, 5), 1)]
    assert (b.dc_current, b.dc_voltage, b.ac_power) == (None, None, None)
    assert rows[(dt.datetime(2021, 1, 1, 10, 0), 2)].dc_voltage is None
    assert export.export_quarantine(wide).count() == 2


def test_export_capacity_gap_matches_sql(spark, sf001):
    got = export_jobs.export_capacity_gap(spark, sf001).collect()[0]
    long = export_jobs.load(spark, sf001).toPandas()
    out = long[~long.inverter_no.isin([4, 7])].groupby("measured_on").ac_power.sum(min_count=0)
    bench = long[long.inverter_no.isin(export_jobs.BENCHMARK)].groupby("measured_on").ac_power.mean()
    stamps = long.measured_on.drop_duplicates().sort_values()
    out = out.reindex(stamps).fillna(0.0)
    bench = bench.reindex(stamps).fillna(0.0)
    days = stamps.dt.date.to_numpy()
    actual = (out * 5 / 60000).groupby(days).sum().mean()
    potential = 24 * (bench * 5 / 60000).groupby(days).sum().mean()
    assert got.actual_mwh == pytest.approx(actual) and got.potential_mwh == pytest.approx(potential)
    assert got.monthly_loss_mwh == pytest.approx(30 * (potential - actual))


def test_export_csv_reads_like_parquet(spark, sf001):
    from fleetspark.session import job_root
    wide = export.read_export(spark, f"{sf001}/plant_export.parquet")
    path = f"{job_root(spark, 'csv_round_trip', sf001)}/export.csv"
    wide.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    back = export.read_export(spark, path)
    assert back.columns == wide.columns
    a, b = export.long_export(wide), export.long_export(back)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_export_profiles_and_anomalies_match_pandas(spark, odd):
    long = export_jobs.load(spark, odd).toPandas()
    prof = export_jobs.export_device_profiles(spark, odd).toPandas().set_index("inverter_no")
    dc = long.dc_voltage * long.dc_current / 1000
    long["ratio"] = np.where((dc > 0.1) & long.ac_power.notna(), long.ac_power / dc, np.nan)
    exp = long.groupby("inverter_no").agg(ac=("ac_power", "mean"), cur=("dc_current", "mean"),
                                          volt=("dc_voltage", "mean"), eff=("ratio", "mean"))
    exp["eff"] *= 100
    donors = exp.drop(index=[4, 6, 7], errors="ignore")
    exp.loc[5, ["volt", "eff"]] = [donors.volt.mean(), donors.eff.mean()]
    for no, r in exp.iterrows():
        got = prof.loc[no]
        for a, b in [(got.ac_power_kw, r.ac), (got.dc_current_a, r.cur), (got.dc_voltage_v, r.volt),
                     (got.efficiency_pct, r.eff)]:
            assert (a is None and np.isnan(b)) or a == pytest.approx(b, rel=1e-9)
        assert got.imputed == (no == 5) and got.device_name == f"Inverter {no:02d}"
    labels = {r.inverter_no: (r.label, r.role) for r in export_jobs.export_dbscan_anomalies(spark, odd).collect()}
    feats = prof[["ac_power_kw", "dc_current_a", "dc_voltage_v", "efficiency_pct"]].dropna().astype(float)
    sd = feats.std(ddof=0).replace(0, np.nan)
    z = ((feats - feats.mean()) / sd).fillna(0.0).to_numpy()
    ids = feats.index.to_numpy()
    d = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2))
    core = (d <= 1.5).sum(axis=1) >= 3
    for i, no in enumerate(ids):
        role = labels[no][1]
        if core[i]:
            assert role == "core"
        elif (core & (d[i] <= 1.5)).any():
            assert role == "border"
        else:
            assert labels[no] == (-1, "noise")


def test_tree_stump_finds_the_best_split_with_ties():
    """A depth-1 tree reaches the lowest squared error of any single split, on values with many ties."""
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(120, 3)), 1)
    x[:40, 2] = 0.5                                   # a block of identical values
    y = np.where(x[:, 1] > 0.2, 3.0, 0.0) + rng.normal(size=120) * 0.3
    got = regression.predict_tree(regression.fit_tree(x, y, max_depth=1), x)
    best = ((y - y.mean()) ** 2).sum()
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for lo, hi in zip(values[:-1], values[1:]):
            left = x[:, f] <= (lo + hi) / 2
            sse = ((y[left] - y[left].mean()) ** 2).sum() + ((y[~left] - y[~left].mean()) ** 2).sum()
            best = min(best, sse)
    assert ((y - got) ** 2).sum() == pytest.approx(best, rel=1e-9)
    # Refitting on the rows in another order gives the same fitted values.
    perm = rng.permutation(len(y))
    again = regression.predict_tree(regression.fit_tree(x[perm], y[perm], max_depth=3), x)
    assert np.allclose(again, regression.predict_tree(regression.fit_tree(x, y, max_depth=3), x))
