"""K-Means on each plant's healthy inverters in principal component space.

The points are one row per healthy inverter of a plant (two scores each), so
a plant's group is bounded by the number of inverters the plant has, never
by its readings. Spark shuffles the points by plant and each plant is
clustered, one task per k and seeding, with numpy: Lloyd iterations from seeded
restarts, keeping the restart with the lowest inertia. Silhouettes of the
resulting labels come from the distributed exact silhouette in
:mod:`fleetspark.operators.clusters`.

Clusters are numbered 0, 1, ... in ascending order of their centre's first
coordinate, so labels do not depend on which restart won.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators import clusters
from fleetspark.session import spread_groups

SEED = 42
RESTARTS = 20


def seed_centres(x: np.ndarray, k: int, rng: np.random.Generator, init: str) -> np.ndarray:
    """``k`` starting centres: careful seeding (``k-means++``) or ``k`` distinct random points."""
    if init == "random":
        return x[rng.choice(len(x), size=k, replace=False)].copy()
    centres = [x[rng.integers(len(x))]]
    d2 = ((x - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        total = d2.sum()
        nxt = x[rng.integers(len(x))] if total <= 0 else x[rng.choice(len(x), p=d2 / total)]
        centres.append(nxt)
        d2 = np.minimum(d2, ((x - nxt) ** 2).sum(axis=1))
    return np.array(centres, dtype=float)


def lloyd(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Lloyd iterations until the labels stop changing; an emptied cluster takes the farthest point.

    A step that lowers the inertia no further also ends the run, which equal points could keep going.
    """
    labels, last = None, np.inf
    for it in itertools.count(1):
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d2.argmin(axis=1)
        if labels is not None and (np.array_equal(new, labels) or d2.min(axis=1).sum() >= last):
            break
        labels, last = new, d2.min(axis=1).sum()
        for c in range(len(centres)):
            members = x[labels == c]
            if len(members):
                centres[c] = members.mean(axis=0)
            else:
                far = int(d2.min(axis=1).argmax())
                centres[c] = x[far]
                labels[far] = c
    inertia = float(((x - centres[labels]) ** 2).sum())
    return labels, centres, inertia, it


def best_of(x: np.ndarray, k: int, init: str = "k-means++", restarts: int = RESTARTS, seed: int = SEED,
            stream: int = 0) -> dict:
    """Best of ``restarts`` seeded runs by inertia, with clusters renumbered by centre order."""
    best = None
    for r in range(restarts):
        rng = np.random.default_rng([seed, stream, r])
        labels, centres, inertia, n_iter = lloyd(x, seed_centres(x, k, rng, init))
        if best is None or inertia < best["inertia"] - 1e-12:
            best = {"labels": labels, "centres": centres.copy(), "inertia": inertia, "n_iter": n_iter}
    order = np.lexsort((best["centres"][:, 1], best["centres"][:, 0]))
    rank = np.empty(k, dtype=int)
    rank[order] = np.arange(k)
    best["labels"] = rank[best["labels"]]
    best["centres"] = best["centres"][order]
    return best


def kmeans(points: DataFrame, columns: Sequence[str] = ("pc1", "pc2"), ks: Sequence[int] = (3,),
           inits: Sequence[str] = ("k-means++",), keys: Sequence[str] = ("plant_id",),
           id_col: str = "inverter_id", restarts: int = RESTARTS) -> DataFrame:
    """Per key, k and seeding: each point's cluster and the run's inertia, centres and iterations.

    Keys with fewer points than ``k`` are skipped for that ``k``. Returns
    ``keys``, ``k``, ``init``, ``id_col``, ``cluster``, ``inertia``,
    ``n_iter`` and ``centres`` (array of coordinate arrays).
    """
    keys, columns = list(keys), list(columns)
    types = {f.name: f.dataType.simpleString() for f in points.schema.fields}

    def per_run(pdf: pd.DataFrame) -> pd.DataFrame:
        k, init = int(pdf["k"].iloc[0]), pdf["init"].iloc[0]
        pdf = pdf.sort_values(id_col)
        cols = [*keys, "k", "init", id_col, "cluster", "inertia", "n_iter", "centres"]
        x = pdf[columns].to_numpy(dtype=float)
        if len(x) < k:
            return pd.DataFrame(columns=cols)
        stream = abs(hash(tuple(int(pdf[c].iloc[0]) for c in keys))) % (2 ** 32)
        res = best_of(x, k, init, restarts, stream=stream)
        out = pdf[[*keys, "k", "init", id_col]].copy()
        out["cluster"] = res["labels"].astype("int32")
        out["inertia"] = res["inertia"]
        out["n_iter"] = res["n_iter"]
        out["centres"] = [[list(map(float, c)) for c in res["centres"]]] * len(out)
        return out[cols]

    schema = ", ".join([*(f"{k} {types[k]}" for k in keys), "k int", "init string", f"{id_col} {types[id_col]}",
                        "cluster int", "inertia double", "n_iter int", "centres array<array<double>>"])
    runs = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(i).alias("init")) for k in ks for i in inits])
    each = points.select(*keys, id_col, *columns, F.inline(runs))
    run_keys = [*keys, "k", "init"]
    return spread_groups(each, *run_keys).groupBy(*run_keys).applyInPandas(per_run, schema)


def labelled_points(points: DataFrame, runs: DataFrame, keys: Sequence[str] = ("plant_id",),
                    id_col: str = "inverter_id") -> DataFrame:
    return points.join(runs, [*keys, id_col], "inner")


def run_quality(points: DataFrame, runs: DataFrame, columns: Sequence[str] = ("pc1", "pc2"),
                keys: Sequence[str] = ("plant_id",), id_col: str = "inverter_id") -> DataFrame:
    """Per key, k and seeding: inertia, iterations, centres and the exact silhouette."""
    keys = list(keys)
    run_keys = [*keys, "k", "init"]
    lab = labelled_points(points, runs, keys, id_col)
    summary = (runs.groupBy(*run_keys)
               .agg(F.first("inertia").alias("inertia"), F.first("n_iter").alias("n_iter"),
                    F.first("centres").alias("centres"), F.count(F.lit(1)).alias("n_points")))
    sil = clusters.silhouette(lab, list(columns), "cluster", run_keys, id_col).select(*run_keys, "silhouette")
    return summary.join(sil, run_keys, "left")
