"""Loss causes, estimated energy and energy versions against their SQL definitions."""

from __future__ import annotations

import pytest

from conftest import assert_same
from fleetspark.operators import shortfall
from fleetspark.plans import queries


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loss_causes_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(queries.loss_causes(spark, path), shortfall.LOSS_CAUSES_SQL, path, ["inverter_id", "month"], abs_=2e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_estimated_energy_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = queries.energy_with_estimates(spark, path)
    assert_same(got, shortfall.ENERGY_WITH_ESTIMATES_SQL, path, ["plant_id", "day"], abs_=2e-9)
    sums = got.groupBy().sum("measured_mwh", "modelled_mwh", "peer_mwh", "n_unfilled").first()
    assert all(v > 0 for v in sums[:3])
