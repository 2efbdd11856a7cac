"""Profiles and exploratory statistics against their SQL definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from fleetspark.operators import explore, profiles
from fleetspark.plans import queries

CASES = [
    (queries.device_profiles, profiles.DEVICE_PROFILES_SQL, ["inverter_id"]),
    (queries.imputed_profiles, profiles.IMPUTED_PROFILES_SQL, ["inverter_id"]),
    (queries.standardize_profiles, profiles.STANDARDIZE_PROFILES_SQL, ["inverter_id"]),
    (queries.box_stats, explore.BOX_STATS_SQL, ["inverter_id", "channel"]),
    (queries.histogram, explore.HISTOGRAM_SQL, ["inverter_id", "bin"]),
    (queries.conversion_curve, explore.CONVERSION_CURVE_SQL, ["inverter_id", "bin"]),
    (queries.mppt_curve, explore.MPPT_CURVE_SQL, ["inverter_id", "volt_bin"]),
    (queries.channel_correlation, explore.CHANNEL_CORRELATION_SQL, ["inverter_id", "x", "y"]),
    (queries.device_correlation, explore.DEVICE_CORRELATION_SQL, ["inverter_a", "inverter_b"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, key, which):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir, key, rel=1e-6, abs_=1e-7)


def test_box_stats_worked_case(spark):
    t = spark.createDataFrame([(1, 1, float(v), None, None) for v in (1, 2, 3, 4, 5, 100)],
                              "plant_id long, inverter_id long, dc_current double, dc_voltage double, ac_power double")
    r = explore.box_stats(t).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)


def test_approx_box_stats_within_rank_error(spark, sf001):
    got = {(r.inverter_id, r.channel): r for r in queries.approx_box_stats(spark, sf001).collect()}
    con = duck(sf001)
    sql = explore.BOX_STATS_SQL  # exact values for n and the row set
    exact = con.execute(sql).fetchall()
    assert len(exact) == len(got)
    bounds_sql = profiles.with_clean("""
    , v AS (
      SELECT inverter_id, 'dc_current' AS channel, dc_current AS value FROM t WHERE dc_current IS NOT NULL
      UNION ALL SELECT inverter_id, 'dc_voltage', dc_voltage FROM t WHERE dc_voltage IS NOT NULL
      UNION ALL SELECT inverter_id, 'ac_power', ac_power FROM t WHERE ac_power IS NOT NULL)
    SELECT inverter_id, channel,
      quantile_cont(value, 0.24), quantile_cont(value, 0.26), quantile_cont(value, 0.49),
      quantile_cont(value, 0.51), quantile_cont(value, 0.74), quantile_cont(value, 0.76)
    FROM v GROUP BY ALL""")
    for inv, ch, a, b, c, d, e, f in con.execute(bounds_sql).fetchall():
        r = got[(inv, ch)]
        assert a - 1e-9 <= r.q1 <= b + 1e-9
        assert c - 1e-9 <= r.median <= d + 1e-9
        assert e - 1e-9 <= r.q3 <= f + 1e-9


def test_histogram_counts_sum(spark, odd):
    h = queries.histogram(spark, odd)
    per = h.groupBy("inverter_id").sum("count").collect()
    t = queries.telemetry(spark, odd).filter("ac_power IS NOT NULL").groupBy("inverter_id").count().collect()
    assert {r[0]: r[1] for r in per} == {r[0]: r[1] for r in t}
    assert h.groupBy("inverter_id").count().filter("count <> 10").count() == 0


def test_device_correlation_in_blocks_and_slices_matches_pairwise(spark, monkeypatch):
    monkeypatch.setattr(explore, "BLOCK_DEVICES", 4)
    monkeypatch.setattr(explore, "CHUNK_READINGS", 200)
    monkeypatch.setattr(explore, "SLICE_TIMES", 16)
    rng = np.random.default_rng(3)
    times = pd.date_range("2022-01-01", periods=120, freq="5min")
    day = np.sin(np.linspace(0, 3, 120))
    values = {i: day * rng.uniform(5, 30) + rng.normal(0, 0.5, 120) for i in range(11)}
    values[11], values[12] = np.full(120, 7.3), np.where(np.arange(120) < 60, 7.3, np.nan)
    values[13] = np.where(np.arange(120) < 60, np.nan, 3.0 + 1e-7 * np.arange(120))  # hardly moves, and never beside 12
    wide = pd.DataFrame(values, index=times)
    wide = wide.where(rng.random(wide.shape) > 0.2)
    long = wide.reset_index(names="measured_on").melt("measured_on", var_name="inverter_id", value_name="ac_power").assign(plant_id=1)
    t = spark.createDataFrame(long.astype({"inverter_id": "int64", "plant_id": "int64"})).select(
        "plant_id", "inverter_id", F.col("measured_on").cast("timestamp_ntz"), F.nanvl("ac_power", F.lit(None)).alias("ac_power"))
    got = {(r.inverter_a, r.inverter_b): r for r in explore.device_correlation(t).collect()}
    assert len(got) == 14 * 13 // 2
    for (a, b), r in got.items():
        both = wide[[a, b]].dropna()
        assert r.n == len(both)
        if len(both) < 2 or both[a].nunique() == 1 or both[b].nunique() == 1:
            assert r.r is None
        else:
            assert r.r == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], abs=1e-6)
    assert got[12, 13].n == 0
