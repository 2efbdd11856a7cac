"""Telemetry stored by inverter: the same rows, one file per bucket and no shuffle for analyses per inverter."""

from __future__ import annotations

import os
import re

import pytest

from conftest import assert_same
from fleetspark.operators import cleaning, explore, performance, profiles, regression
from fleetspark.plans import queries
from fleetspark.session import job_root
from fleetspark.sources import store


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return queries.telemetry_by_inverter(spark, sf001)


def shuffles(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"Exchange (?:hash|range|RoundRobin|Single)\w*", plan)


def test_stored_rows_equal_the_clean_telemetry(stored, sf001):
    assert_same(stored, cleaning.CLEAN_TELEMETRY_SQL, sf001, ["inverter_id", "measured_on"])


@pytest.mark.parametrize("analysis", [profiles.device_profiles, explore.box_stats, explore.histogram, explore.mppt_curve,
                                      explore.channel_correlation, performance.inverter_report,
                                      lambda t: regression.random_split(regression.features(t)),
                                      lambda t: regression.expected_power(regression.features(t))])
def test_analyses_per_inverter_do_not_shuffle_the_stored_table(stored, analysis):
    assert shuffles(analysis(stored)) == []


def test_each_bucket_is_one_file_and_reruns_replace_it(spark, sf001, stored):
    rows, path = stored.count(), f"{job_root(spark, 'telemetry_by_inverter', sf001)}/telemetry".removeprefix("file:")
    buckets = store.bucket_count(spark, f"{sf001}/readings.parquet")
    for _ in range(2):
        files = [f for f in os.listdir(path) if f.endswith(".parquet")]
        assert 0 < len(files) <= buckets
        assert queries.telemetry_by_inverter(spark, sf001).count() == rows


def test_another_session_opens_the_table_as_it_was_stored(spark, sf001):
    rows = queries.telemetry_by_inverter(spark, sf001).count()
    path = f"{job_root(spark, 'telemetry_by_inverter', sf001)}/telemetry"
    buckets = store.bucket_count(spark, f"{sf001}/readings.parquet")
    spark.sql(f"DROP TABLE {store._table_name(path)}")  # an external table: its files stay
    again = store.open_by_inverter(spark, path, buckets)
    assert again.count() == rows and shuffles(profiles.device_profiles(again)) == []


def test_report_agrees_with_its_parts(spark, sf001):
    report = {r.inverter_id: r for r in queries.inverter_report(spark, sf001).collect()}
    means = {r.inverter_id: r for r in queries.device_profiles(spark, sf001).collect()}
    lines = {r.inverter_id: r for r in queries.inverter_linear_fit(spark, sf001).collect()}
    assert report.keys() == means.keys() >= lines.keys()
    # An inverter without DC voltage has neither an efficiency nor a line.
    near = lambda value, rel: None if value is None else pytest.approx(value, rel=rel)
    for i, r in report.items():
        assert r.n_readings == means[i].n_readings and r.efficiency_pct == near(means[i].efficiency_pct, 1e-9)
        assert r.line_r2 == near(lines[i].r2 if i in lines else None, 1e-6)
        assert r.first_reading <= r.last_reading


def test_buckets_stay_small_however_many_messages(spark, monkeypatch):
    for size in (1 << 30, 6 << 30, 60 << 30):
        monkeypatch.setattr(store, "path_bytes", lambda *_: size)
        assert size / store.bucket_count(spark, "readings") <= 8 << 20


def test_messages_are_shuffled_once_to_clean_and_to_store_them(spark, sf001, monkeypatch):
    monkeypatch.setattr(store, "bucket_count", lambda *_: 13)
    monkeypatch.setattr(store, "save_by_inverter", lambda t, path, buckets: t.repartition(buckets, store.BUCKET_KEY))
    assert len(shuffles(queries.telemetry_by_inverter(spark, sf001))) == 1
