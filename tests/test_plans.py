"""Physical plans: the readings scan is pruned and filtered, read once per query, and the work stays in the JVM."""

import re

import pytest

from fleetspark.plans import queries

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _readings_scans(plan: str) -> list[list[str]]:
    """Column lists of every scan of the readings table in ``plan``."""
    scans = []
    for line in plan.splitlines():
        if "FileScan" in line and "readings.parquet" in line:
            cols = re.search(r"FileScan \w+ \[([^\]]*)\]", line).group(1)
            scans.append([re.sub(r"#\d+L?$", "", c.strip()) for c in cols.split(",")])
    return scans


AC_ONLY = [queries.fleet_power, queries.benchmark_power, queries.daily_energy, queries.inverter_daily_energy,
           queries.capacity_gap]


@pytest.mark.parametrize("query", AC_ONLY, ids=[q.__name__ for q in AC_ONLY])
def test_energy_reads_only_ac_power(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    scans = _readings_scans(plan)
    assert len(scans) == 1
    assert "ac_power" in scans[0]
    assert "dc_current" not in scans[0] and "dc_voltage" not in scans[0]


SINGLE_SCAN = AC_ONLY + [queries.clean_telemetry, queries.device_profiles, queries.box_stats, queries.approx_box_stats,
                         queries.histogram, queries.channel_correlation, queries.clipping_hours,
                         queries.inverter_degradation]


def _final_plan(df) -> str:
    """The adaptive plan as it ran: exchanges shared by several branches show as reused."""
    df.collect()
    plan = _plan(df)
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("query", SINGLE_SCAN, ids=[q.__name__ for q in SINGLE_SCAN])
def test_one_filtered_scan_and_no_python(spark, sf001, query):
    plan = _final_plan(query(spark, sf001))
    assert "isFinalPlan=true" in plan
    assert len(_readings_scans(plan)) == 1
    # Clock resets are dropped at the Parquet reader, not after it.
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(measured_on", plan)
    assert not [n for n in PYTHON_NODES if n in plan]


READ_ONCE = [queries.imputed_profiles, queries.standardize_profiles, queries.monthly_energy,
             queries.peak_and_trough, queries.holt_winters_fit, queries.global_pca_scores,
             queries.radius_neighbors, queries.fleet_dbscan_all_plants, queries.anomaly_map]


@pytest.mark.parametrize("query", READ_ONCE, ids=[q.__name__ for q in READ_ONCE])
def test_derived_queries_read_the_messages_once(spark, sf001, query):
    """Per-plant stages built on profiles or daily series do not recompute them per use."""
    assert len(_readings_scans(_final_plan(query(spark, sf001)))) == 1


def test_devices_are_correlated_without_a_row_per_pair_and_time(spark, sf001):
    """The readings are stored once and multiplied as matrices; joins see inverters and their pairs only."""
    plan = _final_plan(queries.device_correlation(spark, sf001))
    assert _readings_scans(plan) == [] and plan.count("FlatMapGroupsInArrow") == 1
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("measured_on" in line for line in joins)
