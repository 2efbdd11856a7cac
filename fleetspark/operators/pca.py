"""Per-key principal components of small feature vectors.

The covariance matrix of each key is one Spark aggregation (``covar_pop`` for
every pair of features, computed with partial aggregation before the shuffle),
so the points are never gathered anywhere. Only the per-key matrices - one row
of ``d * (d + 1) / 2`` numbers per key - reach Python, where ``numpy.linalg.eigh``
diagonalises each of them. Scores are then plain column arithmetic on the
points joined to their key's axes.

Axes are unit eigenvectors in descending eigenvalue order, each signed so that
its largest-magnitude loading is positive (the first such loading on a tie).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.profiles import FEATURES, Z_FEATURES, complete_points, standardize
from fleetspark.sources.tables import IMPUTE_DONOR, cohort


#: Relative difference up to which two loadings count as equal.
TIE = 1e-9


def _key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in keys)


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive.

    Entries within rounding of the largest tie with it, and the first of them decides.
    """
    out = vectors.copy()
    for j in range(out.shape[1]):
        size = np.abs(out[:, j])
        i = int(np.argmax(size >= size.max() * (1 - TIE)))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def principal_axes(points: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("plant_id",),
                   min_points: int = 2) -> DataFrame:
    """Per key: point count, feature means, eigenvalues and axes of the covariance matrix.

    Returns ``keys``, ``n_points``, ``means`` (array), ``eigenvalues`` (array,
    descending, clipped at 0) and ``axes`` (array of arrays, one unit vector
    per component). Keys with fewer than ``min_points`` points give no row.
    """
    keys, columns = list(keys), list(columns)
    d = len(columns)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs = [F.count(F.lit(1)).alias("n_points")]
    aggs += [F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)]
    aggs += [F.covar_pop(columns[i], columns[j]).alias(f"_c{i}_{j}") for i, j in pairs]
    cov = points.groupBy(*keys).agg(*aggs).filter(F.col("n_points") >= min_points)

    def diagonalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                m = np.zeros((d, d))
                for i, j in pairs:
                    m[i, j] = m[j, i] = rec[f"_c{i}_{j}"]
                values, vectors = np.linalg.eigh(m)
                order = np.argsort(-values, kind="stable")
                values = np.clip(values[order], 0.0, None)
                vectors = orient(vectors[:, order])
                rows.append({**{k: rec[k] for k in keys}, "n_points": rec["n_points"],
                             "means": [float(rec[f"_m{i}"]) for i in range(d)],
                             "eigenvalues": [float(v) for v in values],
                             "axes": [[float(x) for x in vectors[:, j]] for j in range(d)]})
            yield pd.DataFrame(rows, columns=[*keys, "n_points", "means", "eigenvalues", "axes"])

    schema = ", ".join(p for p in (_key_schema(points, keys), "n_points long, means array<double>, "
                                   "eigenvalues array<double>, axes array<array<double>>") if p)
    return cov.mapInPandas(diagonalise, schema)


def project(points: DataFrame, axes: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("plant_id",),
            n_components: int = 2, prefix: str = "pc") -> DataFrame:
    """Scores of the centred points on the first ``n_components`` axes of their key.

    Points of keys without axes are dropped (inner join).
    """
    keys, columns = list(keys), list(columns)
    axes = axes.select(*keys, "means", "axes")
    joined = points.join(axes, keys, "inner") if keys else points.crossJoin(axes)
    scores = []
    for c in range(n_components):
        s = F.lit(0.0)
        for j, col in enumerate(columns):
            s = s + (F.col(col) - F.col("means")[j]) * F.col("axes")[c][j]
        scores.append(s.alias(f"{prefix}{c + 1}"))
    return joined.select(*[p for p in points.columns], *scores)


def explained_variance(axes: DataFrame, keys: Sequence[str] = ("plant_id",), threshold: float = 0.80) -> DataFrame:
    """Per key and component: share of variance, cumulative share and whether ``threshold`` is reached.

    When every eigenvalue is 0 the shares are NULL and the flags false.
    """
    keys = list(keys)
    total = F.aggregate("eigenvalues", F.lit(0.0), lambda acc, x: acc + x)
    long = axes.select(*keys, total.alias("_total"), F.posexplode("eigenvalues").alias("_pos", "_ev"))
    ratio = F.when(F.col("_total") > 0, F.col("_ev") / F.col("_total"))
    w = Window.partitionBy(*keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.when(F.col("_total") > 0, F.sum(ratio).over(w))
    return long.select(*keys, (F.col("_pos") + 1).cast("int").alias("component"),
                       ratio.alias("explained_ratio"), cum.alias("cumulative"),
                       F.coalesce(cum >= F.lit(threshold), F.lit(False)).alias("reaches_80"))


# --- the fleet's two PCA views ----------------------------------------------

def healthy_points(imputed: DataFrame, members: DataFrame) -> DataFrame:
    """Each plant's impute donors (the healthy set) with all four profile features present."""
    donors = cohort(members, IMPUTE_DONOR)
    pts = complete_points(imputed.join(donors, ["plant_id", "inverter_id"], "left_semi"), FEATURES)
    return pts.select("plant_id", "inverter_id", *FEATURES)


def healthy_standardized(imputed: DataFrame, members: DataFrame) -> DataFrame:
    """Healthy points z-scored per plant over the healthy points themselves."""
    pts = healthy_points(imputed, members)
    return standardize(pts, FEATURES, Z_FEATURES).select("plant_id", "inverter_id", *Z_FEATURES)


def healthy_axes(imputed: DataFrame, members: DataFrame) -> DataFrame:
    return principal_axes(healthy_standardized(imputed, members), Z_FEATURES)


def healthy_pca(imputed: DataFrame, members: DataFrame) -> DataFrame:
    """Per plant: healthy inverters' scores on their first two principal components."""
    z = healthy_standardized(imputed, members)
    axes = principal_axes(z, Z_FEATURES)
    return project(z, axes, Z_FEATURES).select("plant_id", "inverter_id", "pc1", "pc2")


def pca_variance(imputed: DataFrame, members: DataFrame) -> DataFrame:
    return explained_variance(healthy_axes(imputed, members))


def global_pca_scores(standardized: DataFrame) -> DataFrame:
    """Per plant: scores of all complete standardized profiles on their first two components."""
    pts = complete_points(standardized).select("plant_id", "inverter_id", *Z_FEATURES)
    axes = principal_axes(pts, Z_FEATURES)
    return project(pts, axes, Z_FEATURES).select("plant_id", "inverter_id", "pc1", "pc2")
