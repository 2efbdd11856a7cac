"""Additive Holt-Winters forecasting of per-key series.

A key's series is one value per day (or per month) over the plant's history,
so it is bounded by the length of that history however many readings lie
behind it. Spark shuffles the series by key. The recursion is sequential in
time, so a task takes many series together and moves them day by day: each step
is one numpy operation on all of them and on all weight sets that are tried.

Model (season ``m``, additive trend and season, undamped)::

    l_t = a (y_t - s_{t-m}) + (1 - a) (l_{t-1} + b_{t-1})
    b_t = b (l_t - l_{t-1}) + (1 - b) b_{t-1}
    s_t = g (y_t - l_{t-1} - b_{t-1}) + (1 - g) s_{t-m}
    forecast(h) = l_n + h b_n + s_{n-m+1+((h-1) mod m)}

The classic start takes the mean of the first season as level, the change of
the mean over the second season as trend and the first season's deviations
from the level as seasonal terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.groups import group_starts, whole_groups
from fleetspark.session import spread_groups

# Fixed smoothing weights of the weekly daily-energy model.
FIXED_ALPHA, FIXED_BETA, FIXED_GAMMA = 0.5, 0.25, 0.25
# Candidate weights tried before the local search: 0.1, 0.2, ..., 0.9.
GRID = tuple(round(0.1 * i, 1) for i in range(1, 10))
#: Rows that a task collects before it smooths their series, and series that are smoothed together.
TOGETHER, AT_ONCE = 1 << 17, 256
#: Periods from which a series may be smoothed in blocks, and how many it must have for each series beside it.
LONG, LONG_EACH = 512, 150
#: Periods in a block, and blocks that are worked out together.
BLOCK, BLOCKS = 128, 64


def classic_start(y: np.ndarray, m: int) -> tuple[float, float, np.ndarray]:
    """Level, trend and the ``m`` seasonal terms ``s_{1-m} .. s_0``."""
    l0 = float(y[:m].mean())
    b0 = float((y[m:2 * m].mean() - l0) / m)
    return l0, b0, y[:m] - l0


def smooth(series: Sequence[np.ndarray], m: int, theta: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the recursion for several series at once, with K weight sets each.

    ``series`` go from the longest to the shortest. ``theta`` has shape
    ``(series, K, 5 + m)``: alpha, beta, gamma, the first level and trend and the
    ``m`` first seasonal terms. Returns the sum of squared one-step errors, the
    final level and trend, each of shape ``(series, K)``, and the seasonal ring
    buffer ``(m, series, K)`` in which place ``(t - 1) % m`` holds ``s_t``.

    Where few series are together, long ones first take all their full blocks
    (:func:`smooth_blocks`), and only the rest goes period by period.
    """
    long = sum(len(y) >= max(LONG, LONG_EACH * len(series)) for y in series)
    if long:
        ahead = [smooth_blocks(y, m, t) for y, t in zip(series[:long], theta)]
        rest = [y[done:] for y, (done, _, _) in zip(series, ahead)] + list(series[long:])
        order = sorted(range(len(rest)), key=lambda i: -len(rest[i]))
        start = np.concatenate([np.array([t for _, t, _ in ahead]), theta[long:]])
        sse, level, trend, season = _smooth_steps([rest[i] for i in order], m, start[order])
        back = np.argsort(order)
        sse, level, trend, season = sse[back], level[back], trend[back], season[:, back]
        sse[:long] += np.array([e for _, _, e in ahead])
        return sse, level, trend, season
    return _smooth_steps(series, m, theta)


def smooth_blocks(y: np.ndarray, m: int, theta: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Smooth the full blocks of one series: periods done, ``theta`` with the state after them, squared errors.

    The model is linear: with ``e_t`` the one-step error, level, trend and season
    move by ``a e_t``, ``a b e_t`` and ``g e_t``. So the errors of a block are the sum
    of what its values cause from an empty state and what the state before it
    causes. Both responses are worked out once per weight set; then only the
    states go from block to block, and the rest is matrix products.
    """
    size = m * max(1, BLOCK // m)
    sets, blocks = len(theta), len(y) // size
    a, b, g = (theta[:, i, None] for i in range(3))
    # Columns: each part of the state alone, then a single value of 1 in the first period.
    state = np.repeat(np.eye(m + 2, m + 3)[:, None], sets, axis=1)
    errors = np.empty((size, sets, m + 3))
    for t in range(size):
        level, trend, s = state[0], state[1], state[2 + t % m]
        e = -(level + trend + s)
        if t == 0:
            e[:, -1] += 1
        errors[t] = e
        level += trend + a * e
        trend += a * b * e
        s += g * e
    errors = errors.transpose(1, 0, 2)
    from_state, pulse = np.ascontiguousarray(errors[:, :, :-1]), errors[:, :, -1]
    padded = np.concatenate([np.zeros((sets, size - 1)), pulse], axis=1)
    from_values = np.lib.stride_tricks.sliding_window_view(padded, size, axis=1)[:, :, ::-1]
    onward = np.ascontiguousarray(state[:, :, :-1].transpose(1, 0, 2))
    left = np.arange(size)[::-1]
    moves = np.concatenate([(a + a * b * left)[:, None], np.repeat(a * b, size, axis=1)[:, None],
                            g[:, None] * (np.arange(size) % m == np.arange(m)[:, None])], axis=1)
    now, sse = theta[:, 3:, None].copy(), np.zeros(sets)
    for first in range(0, blocks, BLOCKS):
        values = y[first * size:min(first + BLOCKS, blocks) * size].reshape(-1, size).T
        e = from_values @ values
        moved = moves @ e
        before = np.empty_like(moved)
        for i in range(values.shape[1]):
            before[:, :, i] = now[:, :, 0]
            now = onward @ now + moved[:, :, i, None]
        e += from_state @ before
        sse += np.einsum("kti,kti->k", e, e)
    return blocks * size, np.concatenate([theta[:, :3], now[:, :, 0]], axis=1), sse


def _smooth_steps(series: Sequence[np.ndarray], m: int, theta: np.ndarray) -> tuple[np.ndarray, ...]:
    """:func:`smooth`, period by period for all series."""
    lengths = np.array([len(y) for y in series])
    values = np.zeros((lengths.max(initial=0), len(series), 1))
    for i, y in enumerate(series):
        values[:len(y), i, 0] = y
    alpha, beta, gamma, level, trend = (np.array(theta[:, :, i]) for i in range(5))
    season = np.array(np.moveaxis(theta[:, :, 5:], 2, 0))
    sse = np.zeros_like(level)
    before = -1
    for t, y in enumerate(values):
        # Series that have ended keep their state.
        n = int((lengths > t).sum())
        if n != before:
            before = n
            a, b, g, rest_a, rest_b, rest_g = (w[:n] for w in (alpha, beta, gamma, 1 - alpha, 1 - beta, 1 - gamma))
            l, d, total, seasons = level[:n], trend[:n], sse[:n], season[:, :n]
        y, s = y[:n], seasons[t % m]
        base = l + d
        err = y - (base + s)
        total += err * err
        new = a * (y - s) + rest_a * base
        d[:] = b * (new - l) + rest_b * d
        s[:] = g * (y - base) + rest_g * s
        l[:] = new
    return sse, level, trend, season


def forecast_from_state(n: int, m: int, level: float, trend: float, season: np.ndarray,
                        horizon: int) -> np.ndarray:
    h = np.arange(1, horizon + 1)
    idx = (n + (h - 1) % m) % m
    return level + h * trend + season[idx]


#: Smallest relative gain that a step of the search has to bring, so that it always ends.
GAIN = 1e-8
#: Rounds after which the search also goes on in the direction it has come, and how far, in multiples of the way so far.
PATIENCE, LEAPS = 200, 2.0 ** np.arange(-1, 7)


def _project(theta: np.ndarray) -> np.ndarray:
    """Clip weights into 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha."""
    theta = theta.copy()
    alpha = theta[..., 0] = np.clip(theta[..., 0], 0.0, 1.0)
    theta[..., 1] = np.clip(theta[..., 1], 0.0, alpha)
    theta[..., 2] = np.clip(theta[..., 2], 0.0, 1.0 - alpha)
    return theta


def _errors(series: Sequence[np.ndarray], m: int, theta: np.ndarray) -> np.ndarray:
    """Squared errors of each weight set; those of sets that run away on a long series are infinite."""
    with np.errstate(over="ignore", invalid="ignore"):
        sse = smooth(series, m, theta)[0]
    return np.where(np.isnan(sse), np.inf, sse)


def _grid() -> np.ndarray:
    return np.array([(a, b, g) for a in GRID for b in GRID for g in GRID if b <= a + 1e-12 and g <= 1 - a + 1e-12])


def fit(series: Sequence[np.ndarray], m: int) -> np.ndarray:
    """Weights and start that minimise each series' one-step squared error, as rows of :func:`smooth`'s ``theta``.

    ``series`` go from the longest to the shortest. The constrained grid with the
    classic start is searched first, then a compass search moves every weight and
    start value (level, trend and each seasonal term) while it lowers the error,
    halving its steps when no move helps. Only improvements are taken, so the
    result is never worse than the best grid point. Each series is searched as it
    would be alone; those that are done leave the others to go on.
    """
    starts = np.array([[l0, b0, *s0] for l0, b0, s0 in (classic_start(y, m) for y in series)])
    grid = _grid()
    tried = np.concatenate([np.broadcast_to(grid, (len(series), *grid.shape)),
                            np.repeat(starts[:, None], len(grid), axis=1)], axis=2)
    sse = _errors(series, m, tried)
    own, first = np.arange(len(series)), sse.argmin(axis=1)
    best, best_sse = tried[own, first], sse[own, first]

    scale = np.array([float(np.std(y)) or 1.0 for y in series])[:, None]
    step = np.concatenate([np.full((len(series), 3), 0.05), 0.05 * scale, 0.005 * scale, np.repeat(0.05 * scale, m, axis=1)], axis=1)
    moves = np.concatenate([np.eye(5 + m), -np.eye(5 + m)])
    rounds, before = 0, best.copy()
    while len(own := own[(step[own, :3] >= 1e-6).any(axis=1)]):
        tried = best[own, None] + moves * step[own, None]
        if rounds >= PATIENCE:
            # Along a narrow valley single moves hardly advance, so the way of the last rounds is tried at once.
            tried = np.concatenate([tried, best[own, None] + LEAPS[:, None] * (best - before)[own, None]], axis=1)
        if rounds % len(moves) == 0:
            before = best.copy()
        rounds += 1
        tried = _project(tried)
        sse = _errors([series[i] for i in own], m, tried)
        j = sse.argmin(axis=1)
        found = sse[np.arange(len(own)), j]
        better = found < best_sse[own] * (1 - GAIN)
        best[own[better]], best_sse[own[better]] = tried[better, j[better]], found[better]
        step[own[~better]] /= 2
    return best


def forecast_series(series: Sequence[np.ndarray], m: int, horizon: int, fitted: bool) -> list[dict]:
    """Forecast ``horizon`` steps of each series with fixed weights and the classic start, or with fitted ones."""
    order = sorted(range(len(series)), key=lambda i: -len(series[i]))
    out: list[dict] = [{}] * len(series)
    for first in range(0, len(order), AT_ONCE):
        own = order[first:first + AT_ONCE]
        ys = [series[i] for i in own]
        theta = fit(ys, m) if fitted else np.array(
            [[FIXED_ALPHA, FIXED_BETA, FIXED_GAMMA, l0, b0, *s0] for l0, b0, s0 in (classic_start(y, m) for y in ys)])
        sse, level, trend, season = smooth(ys, m, theta[:, None])
        for n, i in enumerate(own):
            ahead = forecast_from_state(len(ys[n]), m, float(level[n, 0]), float(trend[n, 0]), season[:, n, 0], horizon)
            out[i] = {"forecast": ahead, "alpha": theta[n, 0], "beta": theta[n, 1], "gamma": theta[n, 2], "sse": sse[n, 0]}
    return out


FORECAST_SCHEMA = ("horizon int, forecast double, alpha double, beta double, gamma double, sse double, "
                   "last_period date")


def holt_winters(series: DataFrame, keys: Sequence[str] = ("plant_id",), season: int = 7,
                 horizon: int = 30, fitted: bool = False, unit: str = "day",
                 min_points: int | None = None) -> DataFrame:
    """Per key: Holt-Winters forecasts of ``value`` ordered by ``period``.

    ``unit`` is ``day`` (forecast h is dated h days after the last period) or
    ``month`` (h month ends after it). Keys with fewer than ``min_points``
    periods (two seasons by default) give no rows.
    """
    keys = list(keys)
    need = 2 * season if min_points is None else max(min_points, 2 * season)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields if f.name in keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, keys, TOGETHER):
            starts = group_starts(t, keys)
            ends = np.append(starts[1:], t.num_rows)
            starts, ends = starts[ends - starts >= need], ends[ends - starts >= need]
            if not len(starts):
                continue
            values = t.column("value").to_numpy()
            found = forecast_series([values[a:b] for a, b in zip(starts, ends)], season, horizon, fitted)
            own = t.select([*keys, "period"]).take(np.repeat(ends - 1, horizon))
            columns = {k: own.column(k) for k in keys}
            columns["horizon"] = pa.array(np.tile(np.arange(1, horizon + 1, dtype=np.int32), len(found)))
            columns["forecast"] = pa.array(np.concatenate([f["forecast"] for f in found]))
            columns |= {c: pa.array(np.repeat([f[c] for f in found], horizon)) for c in ("alpha", "beta", "gamma", "sse")}
            yield from pa.table(columns | {"last_period": own.column("period")}).to_batches()

    raw = (spread_groups(series.select(*keys, "period", "value"), *keys).sortWithinPartitions(*keys, "period")
           .mapInArrow(run, f"{key_schema}, {FORECAST_SCHEMA}"))
    if unit == "day":
        period = F.date_add("last_period", F.col("horizon"))
    elif unit == "month":
        period = F.last_day(F.add_months("last_period", F.col("horizon")))
    else:
        raise ValueError(f"unknown unit {unit!r}")
    return raw.withColumn("period", period).drop("last_period")


def error_by_horizon(series: DataFrame, keys: Sequence[str] = ("plant_id",), season: int = 7, horizon: int = 30) -> DataFrame:
    """Per key and days ahead: how far forecasts made in the past missed the series on average.

    Forecasts start every ``season`` periods, the first after two seasons, and know
    only what came before. ``naive_mae`` is for the latest value known for the same
    place in the season, ``fitted_mae`` for :func:`holt_winters` fitted anew at every
    start. ``n`` counts the periods forecast. Shorter series give no rows.
    """
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.schema.fields if f.name in keys)
    ahead = np.arange(horizon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, keys, 1):
            first = group_starts(t, keys)
            for a, b in zip(first, np.append(first[1:], t.num_rows)):
                y = t.column("value").to_numpy()[a:b]
                starts = np.arange(2 * season, len(y), season)
                if not len(starts):
                    continue
                day = starts[:, None] + ahead
                there = day < len(y)
                actual = y[np.minimum(day, len(y) - 1)]
                fitted = np.array([f["forecast"] for f in forecast_series([y[:s] for s in starts], season, horizon, True)])
                naive = y[day - season * (ahead // season + 1)]
                n = there.sum(axis=0)
                known = n > 0
                mae = lambda f: pa.array((np.abs(actual - f) * there).sum(axis=0)[known] / n[known])
                own = t.select(keys).take(np.full(known.sum(), a))
                yield from pa.table({k: own.column(k) for k in keys} | {
                    "horizon": pa.array((ahead + 1)[known].astype(np.int32)), "n": pa.array(n[known]),
                    "naive_mae": mae(naive), "fitted_mae": mae(fitted)}).to_batches()

    return (spread_groups(series.select(*keys, "period", "value"), *keys).sortWithinPartitions(*keys, "period")
            .mapInArrow(run, f"{key_schema}, horizon int, n long, naive_mae double, fitted_mae double"))


def fixed_forecast(series: DataFrame, keys: Sequence[str] = ("plant_id",), season: int = 7,
                   horizon: int = 30) -> DataFrame:
    """Per key: forecasts with the fixed weekly weights and the classic start."""
    keys = list(keys)
    return (holt_winters(series, keys, season, horizon, fitted=False)
            .select(*keys, "horizon", "period", "forecast"))


def fitted_forecast(series: DataFrame, keys: Sequence[str] = ("plant_id",), season: int = 7,
                    horizon: int = 30, unit: str = "day", min_points: int | None = None) -> DataFrame:
    """Per key: forecasts from weights and start fitted to the series, with the fit reported."""
    keys = list(keys)
    return (holt_winters(series, keys, season, horizon, fitted=True, unit=unit, min_points=min_points)
            .select(*keys, "horizon", "period", "forecast", "alpha", "beta", "gamma", "sse"))


def holdout_forecast(split: DataFrame, keys: Sequence[str] = ("plant_id",), season: int = 7,
                     n_test: int = 30) -> DataFrame:
    """Per key and test period: the actual value and the forecast fitted on the train periods.

    ``split`` carries ``period``, ``value`` and ``split`` ('train' or 'test'),
    with at most ``n_test`` test periods per key. The series is gap-free, so
    the h-th test period is h days after the last train period; keys whose
    train part is shorter than two seasons get NULL forecasts.
    """
    keys = list(keys)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    fc = holt_winters(train, keys, season, n_test, fitted=True).select(*keys, "period", "forecast")
    return (test.select(*keys, "period", F.col("value").alias("actual"))
            .join(fc, [*keys, "period"], "left"))


def outlook(monthly: DataFrame, keys: Sequence[str] = ("plant_id",), year: int = 2024,
            horizon: int = 14) -> DataFrame:
    """Per key: yearly-season forecasts of the month ends in ``year`` with the peak and trough marked."""
    from pyspark.sql import Window

    from fleetspark.functions.columns import month_label
    keys = list(keys)
    fc = (fitted_forecast(monthly, keys, season=12, horizon=horizon, unit="month", min_points=24)
          .filter(F.year("period") == F.lit(year)))
    w = Window.partitionBy(*keys)
    first_max = F.min_by("period", F.struct(-F.col("forecast"), F.col("period"))).over(w)
    first_min = F.min_by("period", F.struct(F.col("forecast"), F.col("period"))).over(w)
    return fc.select(*keys, "period", "forecast",
                     (F.col("period") == first_max).alias("is_peak"),
                     (F.col("period") == first_min).alias("is_trough"),
                     month_label("period").alias("month_label"))
