"""Wide exports written for every plant and read back."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.columns import CHANNELS
from fleetspark.plans import export_jobs, queries
from fleetspark.session import job_root
from fleetspark.sources import export, tables


def _folders(spark, path):
    root = f"{job_root(spark, 'write_plant_exports', path)}/exports".removeprefix("file:")
    return {int(d.removeprefix("export=").removesuffix(".csv")): f"{root}/{d}" for d in os.listdir(root) if d.startswith("export=")}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exports_hold_exactly_the_telemetry(spark, request, folder):
    path = request.getfixturevalue(folder)
    for _ in range(2):  # a rerun replaces the files
        written = export_jobs.write_plant_exports(spark, path).collect()
    t = queries.telemetry(spark, path).toPandas()
    found = _folders(spark, path)
    assert found.keys() == set(t.plant_id)
    by_plant = {p: [r for r in written if r.plant_id == p] for p in found}
    for plant in sorted(found)[:4]:
        files = [f for f in os.listdir(found[plant]) if f.endswith(".txt")]
        assert len(files) == 1
        wide = export.read_export(spark, found[plant]).toPandas()
        own = t[t.plant_id == plant]
        assert wide.measured_on.tolist() == sorted(set(own.measured_on.dt.strftime("%Y-%m-%d %H:%M:%S")))
        assert sorted(wide.columns[1:]) == sorted(r.column_name for r in by_plant[plant])
        wide = wide.set_index("measured_on")
        for r in by_plant[plant]:
            values = own[own.inverter_id == r.inverter_id].set_index("measured_on")[r.channel].dropna()
            values.index = values.index.strftime("%Y-%m-%d %H:%M:%S")
            got = wide[r.column_name].dropna()
            assert got.to_dict() == values.to_dict()
            assert r.n_values == len(values) and r.value_sum == pytest.approx(values.sum())


def test_columns_follow_the_sensor_tags(spark):
    # Made-up tags: unclear, shared, missing and repeated ones name no column of their own.
    rows = [(1, 10, ["a_dc_current", "b_dc_current", None, "x_dc_voltage_ac_power", "shared_ac_power", "odd, \"name\" ac_power"]),
            (1, 11, ["shared_ac_power", "temperature", "y_dc_voltage", "y_dc_voltage"]), (2, 20, ["shared_ac_power"]), (3, 30, None)]
    inverters = spark.createDataFrame(rows, "plant_id long, inverter_id long, sensor_tags array<string>")
    got = {(r.plant_id, r.place): (r.inverter_id, r.channel, r.column_name) for r in export.export_columns(inverters).collect()}
    assert got == {(1, 1): (10, "ac_power", 'odd, "name" ac_power'), (1, 2): (10, "dc_current", "a_dc_current"),
                   (1, 3): (11, "dc_voltage", "y_dc_voltage"), (2, 1): (20, "ac_power", "shared_ac_power")}


def test_quoted_names_and_plants_without_columns(spark, tmp_path):
    inverters = spark.createDataFrame([(1, 10, ['odd, "name" ac_power', "c_dc_current"]), (2, 20, None)],
                                      "plant_id long, inverter_id long, sensor_tags array<string>")
    stamp = F.lit("2022-03-04 05:06:07").cast("timestamp_ntz")
    t = spark.createDataFrame([(1, 10, None, None, 2.5), (2, 20, 1.0, 1.0, 1.0)], "plant_id long, inverter_id long, " + ", ".join(
        f"{c} double" for c in CHANNELS)).withColumn("measured_on", stamp)
    columns = {r.column_name: (r.n_values, r.value_sum) for r in export.write_exports(t, inverters, str(tmp_path / "e")).collect()}
    assert columns == {'odd, "name" ac_power': (1, 2.5), "c_dc_current": (0, 0.0)}
    text = lambda plant: [r.value for r in spark.read.text(str(tmp_path / "e" / f"export={plant}.csv")).collect()]
    assert text(1) == ['measured_on,"odd, ""name"" ac_power",c_dc_current', "2022-03-04 05:06:07,2.5,"]
    assert text(2) == ["measured_on", "2022-03-04 05:06:07"]
