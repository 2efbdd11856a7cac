"""Clipping and degradation queries against their SQL definitions and a worked case."""

from datetime import datetime

import pytest

from conftest import assert_same
from fleetspark.operators import performance
from fleetspark.plans import queries

CASES = [
    (queries.clipping_hours, performance.CLIPPING_HOURS_SQL, ["inverter_id", "day"]),
    (queries.inverter_degradation, performance.INVERTER_DEGRADATION_SQL, ["inverter_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir, key, rel=1e-6, abs_=1e-8)


TELEMETRY = ("plant_id long, inverter_id long, measured_on timestamp_ntz, dc_current double, "
             "dc_voltage double, ac_power double")


def _t(spark, rows):
    return spark.createDataFrame(
        [(1, i, datetime.fromisoformat(ts), c, v, a) for ts, i, c, v, a in rows], TELEMETRY)


def test_clipping_worked_case(spark):
    """Inverter 1 (rated 10 kW) clips at 12:05 and 12:10; DC rises only into 12:05.

    Inverter 2 has no rating, inverter 3 no voltage sensor; the first reading of a
    day never has a previous one, so a clipped first reading is not rising.
    """
    rows = [
        ("2023-06-01 12:00:00", 1, 20.0, 500.0, 9.0),
        ("2023-06-01 12:05:00", 1, 24.0, 500.0, 9.9),
        ("2023-06-01 12:10:00", 1, 22.0, 500.0, 9.8),
        ("2023-06-01 12:15:00", 1, 10.0, 500.0, None),
        ("2023-06-02 10:00:00", 1, 30.0, 500.0, 10.0),
        ("2023-06-01 12:00:00", 2, 20.0, 500.0, 50.0),
        ("2023-06-01 12:00:00", 3, 20.0, None, 5.0),
        ("2023-06-01 12:05:00", 3, 30.0, None, 5.0),
    ]
    inv = spark.createDataFrame([(1, 10.0), (2, None), (3, 5.0)], "inverter_id long, rated_ac_kw double")
    got = {(r.inverter_id, str(r.day)): r for r in performance.clipping_hours(_t(spark, rows), inv).collect()}
    assert set(got) == {(1, "2023-06-01"), (1, "2023-06-02"), (2, "2023-06-01"), (3, "2023-06-01")}
    a = got[(1, "2023-06-01")]
    assert (a.n_readings, a.n_clipped, a.n_clipped_dc_rising) == (3, 2, 1)
    assert a.clipped_hours == pytest.approx(10 / 60)
    assert a.peak_ac_kw == 9.9
    b = got[(1, "2023-06-02")]
    assert (b.n_clipped, b.n_clipped_dc_rising) == (1, 0)
    assert got[(2, "2023-06-01")].n_clipped == 0
    c = got[(3, "2023-06-01")]
    assert (c.n_clipped, c.n_clipped_dc_rising) == (2, 0)


def test_degradation_worked_case(spark):
    """Inverter 2 loses 10 points of efficiency and a ninth of the benchmark's output a month."""
    rows = [
        # measured_on, inverter, dc_current, dc_voltage, ac_power (DC power is 10 kW throughout)
        ("2023-01-15 12:00:00", 1, 20.0, 500.0, 9.0), ("2023-01-15 12:00:00", 2, 20.0, 500.0, 9.0),
        ("2023-02-15 12:00:00", 1, 20.0, 500.0, 9.0), ("2023-02-15 12:00:00", 2, 20.0, 500.0, 8.0),
        ("2023-03-15 12:00:00", 1, 20.0, 500.0, 9.0), ("2023-03-15 12:00:00", 2, 20.0, 500.0, 7.0),
    ]
    t = _t(spark, rows)
    members = spark.createDataFrame([(1, 1, "benchmark"), (1, 2, "plant_output")],
                                    "plant_id long, inverter_id long, cohort string")
    got = {r.inverter_id: r for r in performance.inverter_degradation(t, members).collect()}
    one, two = got[1], got[2]
    assert one.n_months == 3 and one.efficiency_trend_per_year == pytest.approx(0.0, abs=1e-9)
    assert one.relative_energy == pytest.approx(1.0)
    assert two.efficiency_pct == pytest.approx(80.0)
    assert two.efficiency_trend_per_year == pytest.approx(-120.0)
    assert two.relative_energy == pytest.approx((9.0 + 8.0 + 7.0) / 27.0)
    assert two.relative_energy_trend_per_year == pytest.approx(-12 / 9.0)
    assert str(two.first_month) == "2023-01-01" and str(two.last_month) == "2023-03-01"
