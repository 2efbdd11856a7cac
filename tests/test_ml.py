"""PCA, neighbours, density clustering and silhouettes against numpy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from fleetspark.operators import clusters, neighbors, pca, profiles
from fleetspark.plans import queries


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _z(spark, data_dir):
    return profiles.complete_points(queries.standardize_profiles(spark, data_dir)).toPandas()


def _by_plant(pdf, cols):
    for pid, g in pdf.groupby("plant_id"):
        yield pid, g["inverter_id"].to_numpy(), g[list(cols)].to_numpy(dtype=float)


def _pairwise(x):
    return np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))


def brute_dbscan(ids, x, eps=1.5, min_samples=3):
    d = _pairwise(x)
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    comp = {}
    order = np.argsort(ids)
    for i in order:
        if not core[i] or i in comp:
            continue
        stack, comp[i] = [i], i
        while stack:
            j = stack.pop()
            for m in np.nonzero(nb[j] & core)[0]:
                if m not in comp:
                    comp[m] = i
                    stack.append(m)
    roots = sorted({ids[r] for r in comp.values()})
    number = {r: n for n, r in enumerate(roots)}
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[ids[i]] = (number[ids[comp[i]]], "core")
        else:
            adj = [number[ids[comp[m]]] for m in np.nonzero(nb[i] & core)[0]]
            out[ids[i]] = (min(adj), "border") if adj else (-1, "noise")
    return out


def test_dbscan_example(spark):
    pts = spark.createDataFrame([(1, i + 1, float(v)) for i, v in enumerate([0, 1.5, 3, 10, 11, 12, 20])],
                                "plant_id long, inverter_id long, x double")
    got = sorted((r.inverter_id, r.label, r.role) for r in neighbors.dbscan(pts, ["x"]).collect())
    assert [g[1] for g in got] == [0, 0, 0, 1, 1, 1, -1]
    assert [g[0] for g in got if g[2] == "core"] == [2, 5]


def test_knn_vote_example(spark):
    pts = spark.createDataFrame([(1, i + 1, float(v), lab) for i, (v, lab) in
                                 enumerate(zip([0, 1, 2, 3, 10, 11], [0, 0, 0, 0, 1, 1]))],
                                "plant_id long, inverter_id long, x double, label int")
    pred = neighbors.knn_vote(pts, ["x"], "label")
    assert {r.predicted for r in pred.collect()} == {0}
    acc = clusters.vote_accuracy(pred).collect()[0]
    assert (acc.n, acc.correct) == (6, 4)
    cells = {(r.label, r.predicted): r["count"] for r in clusters.confusion(pred).collect()}
    assert cells == {(0, 0): 4, (0, 1): 0, (1, 0): 2, (1, 1): 0}


def test_ellipse_example(spark):
    pts = spark.createDataFrame([(1, 0, 1.0, 1.0), (1, 0, 2.0, 3.0), (1, 0, 3.0, 2.0)],
                                "plant_id long, cluster int, ac_power_kw double, efficiency_pct double")
    r = clusters.confidence_ellipse(pts).collect()[0]
    assert (r.centre_x, r.centre_y) == pytest.approx((2.0, 2.0))
    assert r.r == pytest.approx(0.5) and r.scale_x == pytest.approx(1.5) and r.scale_y == pytest.approx(1.5)
    assert r.radius_x == pytest.approx(np.sqrt(1.5)) and r.radius_y == pytest.approx(np.sqrt(0.5))


def test_healthy_pca_matches_numpy(spark, data_dir):
    imp = queries.imputed_profiles(spark, data_dir)
    members = queries.tables.cohort_members(spark, data_dir)
    z = pca.healthy_standardized(imp, members).toPandas()
    got = queries.healthy_pca(spark, data_dir).toPandas().set_index("inverter_id")
    var = queries.pca_variance(spark, data_dir).toPandas()
    for pid, ids, x in _by_plant(z, profiles.Z_FEATURES):
        if len(ids) < 2:
            assert pid not in set(got.plant_id)
            continue
        xc = x - x.mean(axis=0)
        w, v = np.linalg.eigh(np.cov(xc.T, bias=True))
        order = np.argsort(-w)
        w, v = np.clip(w[order], 0, None), pca.orient(v[:, order])
        if w[0] - w[1] > 1e-9 and w[1] - w[2] > 1e-9:
            assert np.allclose(got.loc[ids, ["pc1", "pc2"]].to_numpy(), xc @ v[:, :2], atol=1e-8)
        pv = var[var.plant_id == pid].sort_values("component")
        if w.sum() > 0:
            assert np.allclose(pv.explained_ratio.to_numpy(), w / w.sum(), atol=1e-9)
            assert list(pv.reaches_80) == list(np.cumsum(w / w.sum()) >= 0.8)


def test_nearest_and_radius_match_brute_force(spark, data_dir):
    z = _z(spark, data_dir)
    nn = queries.nearest_neighbors(spark, data_dir).toPandas()
    rad = queries.radius_neighbors(spark, data_dir).toPandas()
    exp_pairs = set()
    for pid, ids, x in _by_plant(z, profiles.Z_FEATURES):
        d = _pairwise(x)
        for i, a in enumerate(ids):
            order = sorted(range(len(ids)), key=lambda j: (d[i, j], ids[j]))[:5]
            got = nn[nn.inverter_id == a].sort_values("rank")
            assert list(got.neighbor_id) == [ids[j] for j in order]
            assert np.allclose(got.distance, [d[i, j] for j in order])
            exp_pairs |= {(a, ids[j]) for j in range(len(ids)) if d[i, j] <= 1.5}
    assert set(zip(rad.inverter_id, rad.neighbor_id)) == exp_pairs
    assert len(rad) == len(exp_pairs)


def test_dbscan_matches_brute_force(spark, data_dir):
    z = _z(spark, data_dir)
    got = {r.inverter_id: (r.label, r.role) for r in queries.dbscan_labels(spark, data_dir).collect()}
    exp = {}
    for _, ids, x in _by_plant(z, profiles.Z_FEATURES):
        exp.update(brute_dbscan(ids, x))
    assert got == exp
    fleet = {r.inverter_id: (r.label, r.role) for r in queries.fleet_dbscan_all_plants(spark, data_dir).collect()}
    assert fleet == brute_dbscan(z["inverter_id"].to_numpy(), z[list(profiles.Z_FEATURES)].to_numpy(float))


def _brute_silhouette(x, labels):
    d = _pairwise(x)
    s = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == lab].mean() for lab in set(labels) if lab != labels[i])
        s.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouettes_match_brute_force(spark, data_dir):
    members = queries.tables.cohort_members(spark, data_dir)
    scores = clusters.benchmark_labels(queries.healthy_pca(spark, data_dir), members).toPandas()
    got = {r.plant_id: r for r in queries.silhouette_score(spark, data_dir).collect()}
    for pid, g in scores.groupby("plant_id"):
        labels = g["cluster"].to_numpy()
        k = len(set(labels))
        if not 2 <= k <= len(g) - 1:
            assert pid not in got
            continue
        assert got[pid].silhouette == pytest.approx(_brute_silhouette(g[["pc1", "pc2"]].to_numpy(), labels),
                                                    abs=1e-9)
    z = clusters.benchmark_labels(profiles.complete_points(queries.standardize_profiles(spark, data_dir)),
                                  members).toPandas()
    approx = queries.approx_silhouette(spark, data_dir).collect()
    if z["cluster"].nunique() >= 2:
        exact = _brute_silhouette(z[list(profiles.Z_FEATURES)].to_numpy(float), z["cluster"].to_numpy())
        assert approx[0].n_points == len(z)
        assert abs(approx[0].silhouette - exact) <= 0.02


def test_sampled_silhouettes_keep_their_stated_error(spark):
    rng = np.random.default_rng(1)
    # One cluster is tight, the other wide and uneven, so a few reference points would tell little.
    x = np.concatenate([rng.normal(0, 0.2, (1500, 2)), rng.standard_t(2, (1500, 2)) + 2])
    labels = np.repeat([0, 1], 1500)
    pts = spark.createDataFrame([(i, int(n), *map(float, v)) for i, (n, v) in enumerate(zip(labels, x))],
                                "inverter_id long, cluster int, a double, b double")
    exact = _brute_silhouette(x, labels)
    for seed in range(5):
        got = clusters.approx_silhouette(pts, ["a", "b"], max_error=0.15, seed=seed).first()
        assert got.n_points == 3000 and abs(got.silhouette - exact) <= 0.15 / 2


SQL_CASES = [
    (queries.cluster_centroids, "cluster_centroids", ["plant_id", "cluster"]),
    (queries.cluster_ellipse, "cluster_ellipse", ["plant_id", "cluster"]),
    (queries.cluster_names, "cluster_names", ["plant_id", "cluster"]),
    (queries.radius_neighbors, "radius_neighbors", ["inverter_id", "neighbor_id"]),
    (queries.nearest_neighbors, "nearest_neighbors", ["inverter_id", "rank"]),
    (queries.regression_features, "regression_features", ["inverter_id", "measured_on"]),
    (queries.regression_metrics, "regression_metrics", ["inverter_id"]),
]


def _sql_for(name):
    from fleetspark.operators import regression
    return {"cluster_centroids": clusters.CLUSTER_CENTROIDS_SQL, "cluster_ellipse": clusters.CLUSTER_ELLIPSE_SQL,
            "cluster_names": clusters.CLUSTER_NAMES_SQL, "radius_neighbors": neighbors.RADIUS_NEIGHBORS_SQL,
            "nearest_neighbors": neighbors.NEAREST_NEIGHBORS_SQL,
            "regression_features": regression.REGRESSION_FEATURES_SQL,
            "regression_metrics": regression.REGRESSION_METRICS_SQL}[name]


@pytest.mark.parametrize("query,name,key", SQL_CASES, ids=[c[1] for c in SQL_CASES])
def test_matches_sql(spark, data_dir, query, name, key):
    from conftest import assert_same
    # For two-point clusters r is +-1, and sqrt(1 - r) turns a rounding difference of 1e-12 in r
    # (it depends on how partial aggregates merge) into about 1e-6 in the radius.
    abs_ = 1e-5 if name == "cluster_ellipse" else 1e-8
    assert_same(query(spark, data_dir), _sql_for(name), data_dir, key, rel=1e-6, abs_=abs_)


def test_kmeans_runs_are_consistent(spark, data_dir):
    from fleetspark.plans import diagnosis
    sweep = diagnosis.kmeans_sweep(spark, data_dir).toPandas()
    for _, g in sweep.groupby("plant_id"):
        g = g.sort_values("k")
        assert (g.silhouette.dropna().between(-1, 1)).all()
        assert (np.diff(g.inertia.to_numpy()) <= 1e-9).all() or len(g) < 2
    labels = diagnosis.kmeans_clusters(spark, data_dir).toPandas()
    for _, g in labels.groupby("plant_id"):
        x = g[["pc1", "pc2"]].to_numpy()
        lab = g.cluster.to_numpy()
        centres = np.array([x[lab == c].mean(axis=0) for c in sorted(set(lab))])
        inertia = sum(((x[lab == c] - centres[i]) ** 2).sum() for i, c in enumerate(sorted(set(lab))))
        assert inertia == pytest.approx(g.inertia.iloc[0], rel=1e-9, abs=1e-9)
        nearest = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        assert (np.array(sorted(set(lab)))[nearest] == lab).all()


def test_knn_exact_with_a_crowded_region(spark):
    # Made-up points: a third crowded into a tiny region (some exact copies), the rest spread out.
    rng = np.random.default_rng(7)
    n = 600
    x = np.vstack([rng.normal(0, 0.001, (n // 3 - 20, 4)), np.zeros((20, 4)), rng.normal(0, 2, (n - n // 3, 4))])
    rows = [(1 + i % 2, i, *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "plant_id long, inverter_id long, a double, b double, c double, e double")
    got = neighbors.nearest(df, ["a", "b", "c", "e"], k=5).toPandas()
    for plant in (1, 2):
        ids = np.array([i for i in range(n) if 1 + i % 2 == plant])
        d = _pairwise(x[ids])
        for row, i in enumerate(ids):
            exp = [ids[j] for j in sorted(range(len(ids)), key=lambda j: (d[row, j], ids[j]))[:5]]
            assert got[got.inverter_id == i].sort_values("rank").neighbor_id.tolist() == exp


@pytest.mark.parametrize("dims", [2, 4])
def test_dbscan_crowded_chain_and_copies(spark, dims):
    # Made-up points: a crowded cluster, exact copies, a thin chain and scattered points.
    rng = np.random.default_rng(11 + dims)
    crowded = rng.normal(0, 0.05, (150, dims))
    copies = np.tile(rng.normal(5, 0.1, (1, dims)), (6, 1))
    chain = np.zeros((25, dims))
    chain[:, 0] = 10 + np.arange(25) * 1.2
    scattered = rng.uniform(-20, 40, (60, dims))
    x = np.vstack([crowded, copies, chain, scattered])
    ids = np.arange(len(x)) * 3 + 1
    cols = [f"c{i}" for i in range(dims)]
    rows = [(1, int(ids[i]), *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "plant_id long, inverter_id long, " + ", ".join(f"{c} double" for c in cols))
    got = {r.inverter_id: (r.label, r.role) for r in neighbors.dbscan(df, cols).collect()}
    assert got == brute_dbscan(ids, x)
