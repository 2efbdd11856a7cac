"""Energy queries against their SQL definitions, on regular and odd tables."""

import pytest

from conftest import assert_same
from fleetspark.operators import cleaning, energy
from fleetspark.plans import queries

CASES = [
    (queries.clean_telemetry, cleaning.CLEAN_TELEMETRY_SQL, ["inverter_id", "measured_on"]),
    (queries.fleet_power, energy.FLEET_POWER_SQL, ["plant_id", "measured_on"]),
    (queries.benchmark_power, energy.BENCHMARK_POWER_SQL, ["plant_id", "measured_on"]),
    (queries.daily_energy, energy.DAILY_ENERGY_SQL, ["plant_id", "day"]),
    (queries.inverter_daily_energy, energy.INVERTER_DAILY_ENERGY_SQL, ["inverter_id", "day"]),
    (queries.capacity_gap, energy.CAPACITY_GAP_SQL, ["plant_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir, key)


def test_fleet_power_never_null(spark, odd):
    df = queries.fleet_power(spark, odd)
    assert df.filter("plant_power_kw IS NULL").count() == 0


def test_worked_case(spark):
    """Three inverters, four timestamps; inverter 3 has no voltage sensor."""
    from datetime import datetime
    rows = [
        # measured_on, inverter, dc_current, dc_voltage, ac_power
        ("2023-01-01 12:00:00", 1, 20.0, 500.0, 9.0), ("2023-01-01 12:00:00", 2, 40.0, 600.0, 18.0),
        ("2023-01-01 12:00:00", 3, 10.0, None, 3.0),
        ("2023-01-01 12:05:00", 1, 40.0, 500.0, 19.0), ("2023-01-01 12:05:00", 2, 20.0, 600.0, None),
        ("2023-01-01 12:05:00", 3, 30.0, None, 11.0),
        ("2023-01-02 00:00:00", 1, 0.25, 400.0, 2.0), ("2023-01-02 00:00:00", 2, 0.0, 0.0, 0.0),
        ("2023-01-02 00:00:00", 3, None, None, None),
        ("2023-01-03 00:00:00", 1, None, None, None), ("2023-01-03 00:00:00", 2, None, None, None),
        ("2023-01-03 00:00:00", 3, None, None, None),
    ]
    t = spark.createDataFrame(
        [(1, i, datetime.fromisoformat(ts), c, v, a) for ts, i, c, v, a in rows],
        "plant_id long, inverter_id long, measured_on timestamp_ntz, dc_current double, "
        "dc_voltage double, ac_power double")
    members = spark.createDataFrame(
        [(1, i, "plant_output") for i in (1, 2, 3)] + [(1, i, "benchmark") for i in (1, 2)] +
        [(1, 1, "benchmark")], "plant_id long, inverter_id long, cohort string")
    inv = spark.createDataFrame([(i, 1) for i in (1, 2, 3)], "inverter_id long, plant_id long")
    fp = {r.measured_on.isoformat(" "): r.plant_power_kw for r in energy.fleet_power(t, members).collect()}
    assert [fp[k] for k in sorted(fp)] == [30.0, 30.0, 2.0, 0.0]
    bp = {r.measured_on.isoformat(" "): r.mean_power_kw for r in energy.benchmark_power(t, members).collect()}
    assert [bp[k] for k in sorted(bp)] == [13.5, 19.0, 1.0, None]
    gap = energy.capacity_gap(t, members, inv).collect()[0]
    assert gap.actual_mwh == pytest.approx(0.001722, abs=1e-6)
    assert gap.potential_mwh == pytest.approx(0.002792, abs=1e-6)
    assert gap.loss_pct == pytest.approx(38.308458, abs=1e-5)
    assert gap.monthly_loss_mwh == pytest.approx(0.032083, abs=1e-6)
