"""Neighbour counts, lowest labels and density clusters against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.operators import kdtree, neighbors


def _distances(a, b):
    total = np.zeros((len(a), len(b)))
    for d in range(a.shape[1]):
        total += (a[:, d, None] - b[None, :, d]) ** 2
    return np.sqrt(total)


@pytest.mark.parametrize("seed", range(8))
def test_forest_answers_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    d, sizes = int(rng.integers(1, 5)), rng.integers(1, 300, 5)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    # Rounded values put many points at one place and many distances exactly on the border.
    points, labels = rng.normal(size=(bounds[-1], d)).round(1), rng.integers(0, 50, bounds[-1])
    forest = kdtree.Forest(points, bounds, labels)
    places, group = rng.normal(size=(200, d)).round(1), rng.integers(0, 5, 200)
    count, lowest = forest.near(places, group, 0.7, limit=10 ** 9)
    few, _ = forest.near(places, group, 0.7, limit=3)
    _, only = forest.near(places, group, 0.7, limit=None)
    for i, g in enumerate(group):
        own = slice(bounds[g], bounds[g + 1])
        near = _distances(places[i:i + 1], points[own])[0] <= 0.7
        best = labels[own][near].min() if near.any() else kdtree.NO_LABEL
        assert (count[i], min(few[i], 3), lowest[i], only[i]) == (near.sum(), min(near.sum(), 3), best, best)


def plain_dbscan(points, eps, min_samples):
    """Labels and roles by the definition, from all distances."""
    near = _distances(points, points) <= eps
    core = near.sum(axis=1) >= min_samples
    labels, clusters = np.full(len(points), -1), 0
    for i in np.flatnonzero(core):
        if labels[i] < 0:
            todo, labels[i] = [i], clusters
            while todo:
                new = np.flatnonzero(near[todo.pop()] & core & (labels < 0))
                labels[new] = clusters
                todo += new.tolist()
            clusters += 1
    for i in np.flatnonzero(~core):
        found = labels[near[i] & core]
        labels[i] = found.min() if len(found) else -1
    return labels, np.where(core, "core", np.where(labels >= 0, "border", "noise"))


def _frame(spark, points, plant):
    names = ["x", "y", "z", "w"][:points.shape[1]]
    rows = [(int(p), i, *map(float, v)) for i, (p, v) in enumerate(zip(plant, points))]
    return spark.createDataFrame(rows, "plant_id long, inverter_id long, " + ", ".join(f"{n} double" for n in names)), names


@pytest.mark.parametrize("d, min_samples, keyed", [(2, 3, True), (3, 4, False), (4, 3, True)])
def test_density_clusters_match_brute_force(spark, monkeypatch, d, min_samples, keyed):
    monkeypatch.setattr(kdtree, "GROUP_PART", 40)
    monkeypatch.setattr(kdtree, "ROWS", 100)
    rng = np.random.default_rng(d)
    centres = rng.uniform(-6, 6, (8, d))
    points = np.concatenate([rng.uniform(-8, 8, (250, d)), centres[rng.integers(8, size=350)] + rng.normal(scale=0.4, size=(350, d)),
                             np.repeat(centres[:1], 60, axis=0)]).round(1)
    plant = rng.integers(0, 2, len(points)) if keyed else np.zeros(len(points), dtype=int)
    frame, names = _frame(spark, points, plant)
    got = {r.inverter_id: (r.label, r.role) for r in neighbors.dbscan(
        frame, names, eps=1.0, min_samples=min_samples, keys=("plant_id",) if keyed else ()).collect()}
    for p in set(plant):
        own = np.flatnonzero(plant == p)
        labels, roles = plain_dbscan(points[own], 1.0, min_samples)
        assert {int(i): got[i] for i in own} == {int(i): (int(n), str(r)) for i, n, r in zip(own, labels, roles)}


def test_points_beside_a_dense_region_store_no_pairs(spark, monkeypatch):
    # A million points in one small region, and loose ones around it.
    n = 1_000_000
    dense = spark.range(n).select(F.lit(1).alias("plant_id"), F.col("id").alias("inverter_id"),
                                  (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0).alias("x"),
                                  (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000.0).alias("y"))
    loose = spark.createDataFrame([(1, n + i, 1.0 + 0.2 * i, 0.5) for i in range(1, 12)] + [(1, n + 20, 9.0, 9.0)],
                                  "plant_id int, inverter_id long, x double, y double")
    stored, real = [], type(dense).checkpoint

    def counting(df, *args):
        out = real(df, *args)
        stored.append(out.count())
        return out

    monkeypatch.setattr(type(dense), "checkpoint", counting)
    got = neighbors.dbscan(dense.unionByName(loose), ["x", "y"], eps=0.25, min_samples=3)
    assert {(r.label, r.role): r["count"] for r in got.groupBy("label", "role").count().collect()} == {
        (0, "core"): n + 10, (0, "border"): 1, (-1, "noise"): 1}
    assert max(stored) <= n + 12
