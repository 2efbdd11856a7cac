"""Daily and monthly series, peak and trough, and seasonal-naive scoring."""

import datetime as dt

import numpy as np
import pytest

from conftest import assert_same
from fleetspark.operators import forecast, timeseries
from fleetspark.plans import queries

CASES = [
    (queries.daily_energy_series, timeseries.DAILY_ENERGY_SERIES_SQL, ["plant_id", "period"]),
    (queries.monthly_energy, timeseries.MONTHLY_ENERGY_SQL, ["plant_id", "period"]),
    (queries.peak_and_trough, timeseries.PEAK_AND_TROUGH_SQL, ["plant_id"]),
    (queries.forecast_metrics, timeseries.FORECAST_METRICS_SQL, ["plant_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir, key, rel=1e-6, abs_=1e-7)


def _daily(spark, rows):
    return spark.createDataFrame(
        [(p, dt.date.fromisoformat(d), float(v)) for p, d, v in rows], "plant_id long, day date, energy_mwh double")


def test_interpolation_and_low_days(spark):
    # A low day inside the series is refilled; low days at the ends shorten it.
    d = _daily(spark, [(1, "2023-01-29", 0.5), (1, "2023-01-30", 2), (1, "2023-01-31", 1),
                       (1, "2023-02-02", 8), (1, "2023-02-03", 4), (1, "2023-02-04", 0.2),
                       (2, "2023-01-01", 0.9)])
    s = timeseries.daily_series(d).orderBy("plant_id", "period").collect()
    assert [r.value for r in s] == [2.0, 4.0, 6.0, 8.0, 4.0]
    assert [r.is_interpolated for r in s] == [False, True, True, False, False]
    assert s[0].period == dt.date(2023, 1, 30) and s[-1].period == dt.date(2023, 2, 3)
    m = timeseries.monthly_totals(timeseries.daily_series(d)).orderBy("period").collect()
    assert [(r.period, r.value, r.n_days) for r in m] == [
        (dt.date(2023, 1, 31), 6.0, 2), (dt.date(2023, 2, 28), 18.0, 3)]


def test_peak_and_trough_earliest_tie(spark):
    rows = [(1, dt.date(2023, m, 28), v) for m, v in zip((1, 2, 3, 4), (5.0, 5.0, 1.0, 1.0))]
    s = spark.createDataFrame(rows, "plant_id long, period date, value double")
    r = timeseries.peak_and_trough(s).collect()[0]
    assert (r.peak_period.month, r.trough_period.month) == (1, 3)


def test_error_metrics_worked_case(spark):
    a = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 3.0), (1, 3.0, 4.0), (1, 0.0, None)],
                              "plant_id long, actual double, forecast double")
    r = timeseries.error_metrics(a).collect()[0]
    assert r.n == 3 and r.mae == pytest.approx(1.0) and r.rmse == pytest.approx(1.0)
    assert r.mape == pytest.approx(61.111111, rel=1e-6)


def test_long_series_are_smoothed_in_blocks_with_equal_results(monkeypatch):
    rng = np.random.default_rng(1)
    series = [20 + 5 * np.sin(np.arange(n) / 58) + rng.normal(0, 1, n) for n in (5003, 4998, 300)]
    weights = np.array([[0.1, 0.1, 0.1], [0.5, 0.25, 0.25], [0.9, 0.1, 0.1]])
    steps = []
    by_step = forecast._smooth_steps
    monkeypatch.setattr(forecast, "_smooth_steps", lambda s, m, t: steps.append(max(map(len, s))) or by_step(s, m, t))
    for m in (7, 12):
        theta = np.array([[[*w, level, trend, *season] for w in weights]
                          for level, trend, season in (forecast.classic_start(y, m) for y in series)])
        for got, expected in zip(forecast.smooth(series, m, theta), by_step(series, m, theta)):
            assert np.allclose(got, expected, rtol=1e-9, atol=1e-9)
    assert max(steps) == 300


def test_weights_that_run_away_are_never_the_best():
    series = [20 + np.random.default_rng(2).normal(0, 1, n) for n in (3000, 2000)]
    # Weights this large make the errors grow without end.
    theta = np.array([[[w, w, w, *start[:2], *start[2]] for w in (3.0, 0.2)] for start in (forecast.classic_start(y, 7) for y in series)])
    sse = forecast._errors(series, 7, theta)
    assert np.isinf(sse[:, 0]).all() and np.isfinite(sse[:, 1]).all()


def test_search_follows_a_narrow_valley():
    # Long filled gaps, on which single moves take thousands of rounds.
    series = np.interp(np.arange(600), np.arange(0, 601, 100), [2, 4, 3, 5, 2, 3, 4])
    calls = []
    errors = forecast._errors
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forecast, "_errors", lambda *a: calls.append(1) or errors(*a))
        forecast.fit([series], 7)
    assert len(calls) < 1500
