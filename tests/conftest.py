"""Shared fixtures: one local Spark session and the fleet table folders."""

from __future__ import annotations

import math
import os
import sys
import uuid

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ("readings", "inverters", "plants", "cohort_members", "plant_export")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from fleetspark.session import build_session
    s = build_session(master="local[8]", app_name="fleetspark-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    # Each test session writes its job tables to a fresh folder beside the checkpoints, so
    # resumable jobs start from nothing instead of finding an earlier session's tables.
    base = s.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    s.conf.set("spark.fleetspark.output.dir", f"{base}/fleetspark-tests-{uuid.uuid4().hex}")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(x, y, rel, abs_):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_)
    return x == y


def assert_same(spark_df, sql: str, data_dir: str, key, rel: float = 1e-7, abs_: float = 1e-9):
    """Compare a Spark result with a DuckDB query over the same tables, row by key."""
    cols = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp = [dict(zip(names, r)) for r in res.fetchall()]
    assert sorted(names) == sorted(cols), (names, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    key = list(key)
    gk = {tuple(_plain(r[k]) for k in key): r for r in got}
    ek = {tuple(_plain(r[k]) for k in key): r for r in exp}
    assert len(gk) == len(got), "duplicate keys in result"
    assert gk.keys() == ek.keys()
    for k, g in gk.items():
        e = ek[k]
        for c in cols:
            assert _close(_plain(g[c]), _plain(e[c]), rel, abs_), (k, c, g[c], e[c])
