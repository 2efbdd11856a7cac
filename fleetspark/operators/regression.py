"""Per-inverter models of AC power from the DC inputs.

* Linear least squares needs only first and second moments, so every
  inverter's fit is one Spark aggregation (``covar_pop`` / ``var_pop``, which
  merge partial results stably) and a closed-form 2x2 solve in column
  expressions. Nothing leaves the JVM.
* Regression trees and forests need the rows themselves. Spark shuffles the
  rows by inverter and each group is fitted in one Arrow batch with numpy.
  A group is one inverter's readings, which the fixed history bounds
  (at most 288 five-minute readings a day), however large the fleet grows.
* The 70/30 split ranks each inverter's rows by a seeded hash of their key,
  so it is the same for any partitioning or file layout of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import dc_power_kw
from fleetspark.session import spread_groups

KEYS = ("plant_id", "inverter_id")
LINEAR_FEATURES = ("dc_current", "dc_voltage")
TREE_FEATURES = ("dc_current", "dc_voltage", "dc_power_physics")
SEED = 42
TEST_SHARE = 0.3
MAX_DEPTH = 6
N_TREES = 20
#: Features are taken as collinear when the determinant of their correlations is at most this.
COLLINEAR = 1e-10


def features(t: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Complete readings with the DC features and AC power as the label."""
    complete = t.filter(F.col("dc_current").isNotNull() & F.col("dc_voltage").isNotNull()
                        & F.col("ac_power").isNotNull())
    return complete.select(*keys, "measured_on", "dc_current", "dc_voltage",
                           dc_power_kw().alias("dc_power_physics"), F.col("ac_power").alias("label"))


def random_split(rows: DataFrame, keys: Sequence[str] = KEYS, seed: int = SEED,
                 test_share: float = TEST_SHARE) -> DataFrame:
    """Mark exactly ``ceil(test_share * n)`` rows of each key as 'test', the rest 'train'.

    Rows are ranked by a hash of ``(keys, measured_on, seed)``, unrelated to
    time order and independent of partitioning.
    """
    keys = list(keys)
    h = F.xxhash64(*[F.col(k) for k in keys], F.col("measured_on"), F.lit(seed))
    w = Window.partitionBy(*keys).orderBy(h, F.col("measured_on"))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    # ceil(share * n) in integers, so that no rounding moves a row across the boundary.
    share = Fraction(test_share).limit_denominator(10_000)
    n_test = F.floor((n * F.lit(share.numerator) + F.lit(share.denominator - 1)) / F.lit(share.denominator))
    return (rows.withColumn("_rank", F.row_number().over(w))
            .withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train"))
            .drop("_rank"))


# --- linear least squares ----------------------------------------------------

def linear_fit(rows: DataFrame, keys: Sequence[str] = KEYS, x: Sequence[str] = LINEAR_FEATURES,
               y: str = "label", tolerance: float = COLLINEAR) -> DataFrame:
    """Per key: intercept and two coefficients minimising the squared error, and the fit's R squared.

    The fit is undetermined (all NULL) with fewer than 3 rows, a constant
    feature, or features collinear within ``tolerance``.
    """
    x1, x2 = x
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"), F.avg(y).alias("_my"),
        F.var_pop(x1).alias("_v1"), F.var_pop(x2).alias("_v2"), F.var_pop(y).alias("_vy"),
        F.covar_pop(x1, x2).alias("_c12"), F.covar_pop(x1, y).alias("_c1y"), F.covar_pop(x2, y).alias("_c2y"),
        # Summed variances of a constant can end slightly above zero; its minimum and maximum are equal.
        ((F.min(x1) < F.max(x1)) & (F.min(x2) < F.max(x2))).alias("_varies"), (F.min(y) < F.max(y)).alias("_y_varies"))
    v1, v2, c12 = F.col("_v1"), F.col("_v2"), F.col("_c12")
    det = v1 * v2 - c12 * c12
    ok = (F.col("n") >= 3) & F.col("_varies") & (v1 > 0) & (v2 > 0) & (det > F.lit(tolerance) * v1 * v2)
    b1 = F.when(ok, (v2 * F.col("_c1y") - c12 * F.col("_c2y")) / det)
    b2 = F.when(ok, (v1 * F.col("_c2y") - c12 * F.col("_c1y")) / det)
    out = g.withColumn("coef_current", b1).withColumn("coef_voltage", b2)
    intercept = F.col("_my") - F.col("coef_current") * F.col("_m1") - F.col("coef_voltage") * F.col("_m2")
    explained = F.col("coef_current") * F.col("_c1y") + F.col("coef_voltage") * F.col("_c2y")
    r2 = F.when(ok & F.col("_y_varies"), explained / F.col("_vy"))
    return out.select(*keys, "n", intercept.alias("intercept"), "coef_current", "coef_voltage", r2.alias("r2"))


def expected_power(rows: DataFrame, keys: Sequence[str] = KEYS, tolerance: float = COLLINEAR) -> DataFrame:
    """Per key and day: the day's mean power against the line fitted on all earlier days.

    Days are reduced to sums of products first, and a running total of those
    sums holds everything the fit on earlier days needs, so no reading is used
    twice. Values are taken relative to the key's first reading, which keeps the
    sums small and never changes when later days are added.
    """
    keys = list(keys)
    cols = {"x": "dc_current", "z": "dc_voltage", "y": "label"}
    first = Window.partitionBy(*keys).orderBy("measured_on").rowsBetween(Window.unboundedPreceding, 0)
    near = rows.select(*keys, F.to_date("measured_on").alias("day"), F.first("label").over(first).alias("_y0"), *[
        (F.col(c) - F.first(c).over(first)).alias(v) for v, c in cols.items()])
    pairs = ("xx", "zz", "yy", "xz", "xy", "zy")
    days = near.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).alias("n"), F.first("_y0").alias("_y0"), *[F.sum(v).alias(v) for v in cols],
        *[F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in pairs],
        *[f(v).alias(f"{n}_{v}") for v in "xz" for n, f in (("lo", F.min), ("hi", F.max))])
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_train"),
                       *[F.sum(c).over(before).alias(f"p_{c}") for c in [*cols, *pairs]],
                       *[(F.min(f"lo_{v}").over(before) < F.max(f"hi_{v}").over(before)).alias(f"varies_{v}") for v in "xz"])
    n = F.col("n_train")
    cov = {p: F.col(f"p_{p}") / n - F.col(f"p_{p[0]}") * F.col(f"p_{p[1]}") / (n * n) for p in pairs}
    fit = past.withColumns({f"c_{p}": F.when(n > 0, cov[p]) for p in pairs})
    c = {p: F.col(f"c_{p}") for p in pairs}
    det = c["xx"] * c["zz"] - c["xz"] * c["xz"]
    ok = (n >= 3) & F.col("varies_x") & F.col("varies_z") & (det > F.lit(tolerance) * c["xx"] * c["zz"])
    fit = fit.withColumns({"b": F.when(ok, (c["zz"] * c["xy"] - c["xz"] * c["zy"]) / det),
                           "d": F.when(ok, (c["xx"] * c["zy"] - c["xz"] * c["xy"]) / det)})
    b, d = F.col("b"), F.col("d")
    a = (F.col("p_y") - b * F.col("p_x") - d * F.col("p_z")) / n
    day = {p: F.col(p) / F.col("n") - F.col(p[0]) * F.col(p[1]) / (F.col("n") * F.col("n")) for p in pairs}
    mean = {v: F.col(v) / F.col("n") for v in cols}
    expected = F.when(ok, a + b * mean["x"] + d * mean["z"])
    spread = (day["yy"] + b * b * day["xx"] + d * d * day["zz"] - 2 * b * day["xy"] - 2 * d * day["zy"] + 2 * b * d * day["xz"])
    off = mean["y"] - expected
    return fit.select(*keys, "day", "n_train", "n", (mean["y"] + F.col("_y0")).alias("actual_kw"),
                      (expected + F.col("_y0")).alias("expected_kw"),
                      F.when(ok, F.sqrt(F.greatest(spread, F.lit(0.0)) + off * off)).alias("rmse_kw"))


def linear_predictions(split: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Test rows with the prediction of the line fitted on the key's train rows."""
    keys = list(keys)
    fit = linear_fit(split.filter(F.col("split") == "train"), keys)
    test = split.filter(F.col("split") == "test")
    pred = (F.col("intercept") + F.col("coef_current") * F.col("dc_current")
            + F.col("coef_voltage") * F.col("dc_voltage"))
    return (test.join(fit.select(*keys, "intercept", "coef_current", "coef_voltage"), keys, "left")
            .select(*keys, "measured_on", "label", pred.alias("prediction")))


MODELS = ("linear", "tree", "forest")


# --- trees and forests (numpy inside one inverter's group) -------------------

def fit_tree(x: np.ndarray, y: np.ndarray, max_depth: int = MAX_DEPTH) -> tuple[np.ndarray, ...]:
    """Squared-error regression tree with exact splits, as flat node arrays.

    Returns ``(feature, threshold, left, right, value)``; leaves have feature -1.
    A node is split when it is above the depth limit, holds two or more
    distinct rows and some split lowers its squared error. Each feature is
    sorted once at the root; a split filters those orders, which keeps every
    node's rows sorted by value with ties in row order, as a stable sort would.
    """
    feature, threshold, left, right, value = [], [], [], [], []
    n = len(y)
    by_feature = [np.argsort(x[:, f], kind="stable") for f in range(x.shape[1])]
    stack = [(np.arange(n), by_feature, 0, -1, False)]
    while stack:
        idx, orders, depth, parent, is_right = stack.pop()
        node = len(feature)
        ys = y[idx]
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(float(ys.mean()))
        if parent >= 0:
            (right if is_right else left)[parent] = node
        if depth >= max_depth or len(idx) < 2:
            continue
        best = (float(((ys - ys.mean()) ** 2).sum()) * (1 - 1e-12), -1, 0.0)
        for f in range(x.shape[1]):
            xs_sorted, ys_sorted = x[orders[f], f], y[orders[f]]
            cut = np.nonzero(xs_sorted[1:] > xs_sorted[:-1])[0]
            if len(cut) == 0:
                continue
            s1, s2 = np.cumsum(ys_sorted), np.cumsum(ys_sorted * ys_sorted)
            nl = cut + 1.0
            nr = len(idx) - nl
            sl, sr = s1[cut], s1[-1] - s1[cut]
            ql, qr = s2[cut], s2[-1] - s2[cut]
            sse = (ql - sl * sl / nl) + (qr - sr * sr / nr)
            j = int(np.argmin(sse))
            if sse[j] < best[0]:
                below, above = float(xs_sorted[cut[j]]), float(xs_sorted[cut[j] + 1])
                # The middle of two neighbouring doubles can round up, which would leave nothing on the right.
                middle = below + (above - below) / 2
                best = (float(sse[j]), f, middle if middle < above else below)
        if best[1] < 0:
            continue
        feature[node], threshold[node] = best[1], best[2]
        go_left = x[idx, best[1]] <= best[2]
        in_left = np.zeros(n, dtype=bool)
        in_left[idx[go_left]] = True
        stack.append((idx[~go_left], [o[~in_left[o]] for o in orders], depth + 1, node, True))
        stack.append((idx[go_left], [o[in_left[o]] for o in orders], depth + 1, node, False))
    return (np.array(feature), np.array(threshold), np.array(left), np.array(right), np.array(value))


def predict_tree(tree: tuple[np.ndarray, ...], x: np.ndarray) -> np.ndarray:
    feature, threshold, left, right, value = tree
    node = np.zeros(len(x), dtype=int)
    while True:
        f = feature[node]
        inner = f >= 0
        if not inner.any():
            return value[node]
        rows = np.nonzero(inner)[0]
        go_left = x[rows, f[rows]] <= threshold[node[rows]]
        node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])


def fit_forest(x: np.ndarray, y: np.ndarray, n_trees: int = N_TREES, max_depth: int = MAX_DEPTH,
               seed: int = SEED, stream: int = 0) -> list[tuple[np.ndarray, ...]]:
    """Trees on bootstrap samples; ``stream`` separates the random draws of different keys."""
    rng = np.random.default_rng([seed, stream])
    trees = []
    for _ in range(n_trees):
        sample = rng.integers(0, len(y), len(y))
        trees.append(fit_tree(x[sample], y[sample], max_depth))
    return trees


def tree_predictions(split: DataFrame, keys: Sequence[str] = KEYS, models: Sequence[str] = ("tree", "forest"),
                     feature_cols: Sequence[str] = TREE_FEATURES) -> DataFrame:
    """Test rows with the predictions of the requested tree models fitted on the key's train rows."""
    keys, feature_cols, models = list(keys), list(feature_cols), list(models)
    cols = [*keys, "measured_on", *feature_cols, "label", "split"]
    key_types = {f.name: f.dataType.simpleString() for f in split.schema.fields}

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        # Bootstrap samples are drawn by place, so the order must not depend on how the rows arrive.
        pdf = pdf.sort_values("measured_on")
        train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        out_cols = [*keys, "measured_on", "label", "model", "prediction"]
        if test.empty:
            return pd.DataFrame(columns=out_cols)
        xt = test[feature_cols].to_numpy(dtype=float)
        parts = []
        for model in models:
            if train.empty:
                pred = np.full(len(test), np.nan)
            else:
                xs, ys = train[feature_cols].to_numpy(dtype=float), train["label"].to_numpy(dtype=float)
                if model == "tree":
                    pred = predict_tree(fit_tree(xs, ys), xt)
                else:
                    stream = abs(hash(tuple(int(pdf[k].iloc[0]) for k in keys))) % (2 ** 32)
                    trees = fit_forest(xs, ys, stream=stream)
                    pred = np.mean([predict_tree(t, xt) for t in trees], axis=0)
            part = test[[*keys, "measured_on", "label"]].copy()
            part["model"] = model
            part["prediction"] = pred
            parts.append(part)
        return pd.concat(parts, ignore_index=True)[out_cols]

    schema = ", ".join([*(f"{k} {key_types[k]}" for k in keys), "measured_on timestamp_ntz", "label double",
                        "model string", "prediction double"])
    return spread_groups(split.select(*cols), *keys).groupBy(*keys).applyInPandas(per_key, schema)


def all_predictions(split: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Test predictions of the linear, tree and forest models, with a ``model`` column."""
    keys = list(keys)
    lin = linear_predictions(split, keys).withColumn("model", F.lit("linear"))
    trees = tree_predictions(split, keys)
    cols = [*keys, "measured_on", "label", "model", "prediction"]
    return lin.select(*cols).unionByName(trees.select(*cols))


# --- metrics -----------------------------------------------------------------

def fit_metrics(df: DataFrame, keys: Sequence[str], actual: str = "actual", predicted: str = "predicted"
                ) -> DataFrame:
    """Per key: n, R squared (1 - SSE/SST, NULL for a constant), MAE and RMSE."""
    err = F.col(actual) - F.col(predicted)
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("_sse"),
                              F.var_pop(actual).alias("_var"), F.avg(F.abs(err)).alias("mae"),
                              (F.min(actual) < F.max(actual)).alias("_varies"))
    sst = F.col("_var") * F.col("n")
    return g.select(*keys, "n", F.when(F.col("_varies"), F.lit(1.0) - F.col("_sse") / sst).alias("r2"), "mae",
                    F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"))


def physics_metrics(rows: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """How well the physical DC power predicts AC power, per key, over all rows."""
    return fit_metrics(rows.select(*keys, F.col("label").alias("actual"),
                                   F.col("dc_power_physics").alias("predicted")), keys)


def compare(split: DataFrame, preds: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key and model: train and test row counts and test metrics over non-null predictions."""
    keys = list(keys)
    counts = split.groupBy(*keys).agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                                      F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
    scored = fit_metrics(preds.filter(F.col("prediction").isNotNull())
                         .select(*keys, "model", F.col("label").alias("actual"),
                                 F.col("prediction").alias("predicted")), [*keys, "model"])
    # Every key with test rows has a prediction of each model, so the fits need not run again to list them.
    named = (counts.filter(F.col("n_test") > 0)
             .withColumn("model", F.explode(F.array(*[F.lit(m) for m in MODELS]))))
    return (named.join(scored, [*keys, "model"], "left")
            .select(*keys, "model", "n_train", "n_test", "r2", "mae", "rmse"))


# Reference SQL (DuckDB) for the regression rows and the physical-power baseline.
def _with_clean(body: str) -> str:
    from fleetspark.operators.cleaning import with_clean
    return with_clean(body)


REGRESSION_FEATURES_SQL = _with_clean("""
SELECT plant_id, inverter_id, measured_on, dc_current, dc_voltage,
       dc_voltage * dc_current / 1000 AS dc_power_physics, ac_power AS label
FROM t WHERE dc_current IS NOT NULL AND dc_voltage IS NOT NULL AND ac_power IS NOT NULL
""")

REGRESSION_METRICS_SQL = _with_clean("""
, f AS (SELECT plant_id, inverter_id, ac_power AS a, dc_voltage * dc_current / 1000 AS p FROM t
        WHERE dc_current IS NOT NULL AND dc_voltage IS NOT NULL AND ac_power IS NOT NULL)
SELECT plant_id, inverter_id, count(*) AS n,
       CASE WHEN min(a) < max(a) THEN 1 - sum((a - p) * (a - p)) / (var_pop(a) * count(*)) END AS r2,
       avg(abs(a - p)) AS mae, sqrt(sum((a - p) * (a - p)) / count(*)) AS rmse
FROM f GROUP BY ALL
""")
