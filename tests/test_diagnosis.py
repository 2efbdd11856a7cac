"""The scheduled health run agrees with its stages and resumes without rewriting them."""

from __future__ import annotations

import os

import pytest

from fleetspark.plans import diagnosis, queries
from fleetspark.session import job_root


def _stamps(root: str) -> dict[str, float]:
    out = {}
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".parquet"):
                p = os.path.join(dirpath, f)
                out[p] = os.path.getmtime(p)
    return out


def test_health_report_matches_its_stages(spark, sf001):
    report = {r.plant_id: r for r in diagnosis.plant_health_report(spark, sf001).collect()}
    profiles = queries.device_profiles(spark, sf001).groupBy("plant_id").count().collect()
    assert {r.plant_id: r["count"] for r in profiles} == {p: r.n_inverters for p, r in report.items()}
    labels = queries.dbscan_labels(spark, sf001).filter("label = -1").groupBy("plant_id").count().collect()
    noise = {r.plant_id: r["count"] for r in labels}
    assert all(r.n_anomalies == noise.get(p, 0) for p, r in report.items())
    for g in queries.capacity_gap(spark, sf001).collect():
        assert report[g.plant_id].actual_mwh == pytest.approx(g.actual_mwh)
        assert report[g.plant_id].potential_mwh == pytest.approx(g.potential_mwh)
    series = queries.daily_energy_series(spark, sf001).groupBy("plant_id").count().collect()
    days = {r.plant_id: r["count"] for r in series}
    assert all(r.series_days == days.get(p, 0) for p, r in report.items())


def test_health_report_rerun_rewrites_nothing(spark, sf001):
    diagnosis.plant_health_report(spark, sf001)
    root = job_root(spark, "plant_health_report", sf001)
    if not root.startswith("/") and not root.startswith("file:"):
        pytest.skip("stage tables are not on a local file system")
    local = root.replace("file:", "")
    before = _stamps(local)
    diagnosis.plant_health_report(spark, sf001)
    assert _stamps(local) == before and before


def test_fleet_diagnosis_counts(spark, sf001):
    diag = {r.plant_id: r for r in diagnosis.fleet_diagnosis(spark, sf001).collect()}
    imputed = queries.imputed_profiles(spark, sf001).groupBy("plant_id").count().collect()
    assert {r.plant_id: r["count"] for r in imputed} == {p: r.n_inverters for p, r in diag.items()}
    for r in diag.values():
        assert r.knn_accuracy is None or 0 <= r.knn_accuracy <= 1
