"""Neighbour searches and density clustering on small vectors, as grid joins.

Points are hashed to a grid of cells. Two points within distance ``r`` of each
other lie in the same or in adjacent cells of side ``r``, so a search only
compares a point with the ``3^d`` cells around it: one side of an equi-join
is the points keyed by their cell, the other the points replicated once per
adjacent cell. Spark shuffles both by ``(key, cell)``; no key's points are
ever gathered in one task and no all-pairs product is formed.

* radius search: one grid join at side ``r``;
* exact k-nearest neighbours: grid joins at growing cell sides, starting from
  a side sized to the key's density. A point whose k-th candidate lies within
  the current side is final (anything outside the adjacent cells is farther
  than the side); the others move to the next level with twice the side,
  until the side reaches the key's extent;
* density clustering: crowded cells are core as they are, and k-d trees tell what
  the other points have around them without listing pairs. Connected components
  are found by alternating stars, a logarithmic number of join rounds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.components import star_components
from fleetspark.operators.kdtree import near_points
from fleetspark.session import ensure_checkpoint_dir

ID = "_id"
NBR = "_nbr"


def _distance(columns: Sequence[str], left: str = "a", right: str = "b") -> Column:
    s = F.lit(0.0)
    for c in columns:
        diff = F.col(f"{left}.{c}") - F.col(f"{right}.{c}")
        s = s + diff * diff
    return F.sqrt(s)


def _with_cells(pts: DataFrame, columns: Sequence[str], side: Column, origin: Sequence[Column] | None = None
                ) -> DataFrame:
    for i, c in enumerate(columns):
        base = F.col(c) if origin is None else F.col(c) - origin[i]
        pts = pts.withColumn(f"_cell{i}", F.floor(base / side).cast("long"))
    return pts


def _around(pts: DataFrame, d: int) -> DataFrame:
    """One row for each of the ``3^d`` cells equal or adjacent to a point's own.

    The size that the optimizer expects leaves out these copies, so the hint keeps
    a join from collecting them on the driver to broadcast them.
    """
    for i in range(d):
        pts = (pts.withColumn("_o", F.explode(F.sequence(F.lit(-1), F.lit(1))))
               .withColumn(f"_cell{i}", F.col(f"_cell{i}") + F.col("_o")).drop("_o"))
    return pts.hint("merge")


def _grid_candidates(probe: DataFrame, build: DataFrame, columns: Sequence[str], keys: Sequence[str]
                     ) -> DataFrame:
    """Pairs (probe point, build point) whose cells are equal or adjacent, with their distance.

    Both sides carry ``_cell0 ..``; the probe side is replicated over the
    ``3^d`` offsets and joined to the build side on ``keys`` and the cell.
    """
    cells = [f"_cell{i}" for i in range(len(columns))]
    a, b = _around(probe, len(columns)).alias("a"), build.alias("b")
    cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*keys, *cells]]
    return a.join(b, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in keys], F.col(f"a.{ID}").alias(ID), F.col(f"b.{ID}").alias(NBR),
        _distance(columns).alias("distance"))


def _prepare(points: DataFrame, columns: Sequence[str], keys: Sequence[str], id_col: str) -> DataFrame:
    return points.select(*keys, F.col(id_col).alias(ID), *columns)


def radius_pairs(points: DataFrame, columns: Sequence[str], eps: float, keys: Sequence[str] = ("plant_id",),
                 id_col: str = "inverter_id") -> DataFrame:
    """Every ordered pair of points of the same key within distance ``eps`` (boundary and self included).

    Returns ``keys``, ``_id``, ``_nbr`` and ``distance``.
    """
    keys, columns = list(keys), list(columns)
    pts = _with_cells(_prepare(points, columns, keys, id_col), columns, F.lit(float(eps)))
    return _grid_candidates(pts, pts, columns, keys).filter(F.col("distance") <= F.lit(float(eps)))


def knn(points: DataFrame, columns: Sequence[str], k: int = 5, keys: Sequence[str] = ("plant_id",),
        id_col: str = "inverter_id") -> DataFrame:
    """Exact ``k`` nearest points of the same key, itself included, ties to the smaller id.

    Returns ``keys``, ``_id``, ``rank`` (1..k), ``_nbr`` and ``distance``; a
    key with fewer than ``k`` points lists all of them. Points at one place are
    searched once, under their smallest id. Of a place only its ``k`` smallest
    ids can be among anyone's nearest, so crowds of equal points stay cheap.
    """
    keys, columns = list(keys), list(columns)
    ensure_checkpoint_dir(points.sparkSession)
    pts = _prepare(points, columns, keys, id_col).checkpoint()
    places = pts.groupBy(*keys, *columns).agg(F.min(ID).alias("_place"))
    homes = pts.join(places, [*keys, *columns], "inner").select(*keys, ID, "_place").checkpoint()
    near = _knn_places(places.withColumnRenamed("_place", ID), columns, k, keys)
    by_id = Window.partitionBy(*keys, "_place").orderBy(ID)
    first = (homes.withColumn("_n", F.row_number().over(by_id)).filter(F.col("_n") <= k)
             .select(*keys, F.col("_place").alias(NBR), F.col(ID).alias("_member")))
    best = Window.partitionBy(*keys, "_place").orderBy("distance", "_member")
    answers = (near.drop("rank").withColumnRenamed(ID, "_place").join(first, [*keys, NBR], "inner")
               .withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k))
    return (homes.join(answers, [*keys, "_place"], "inner")
            .select(*keys, ID, "rank", F.col("_member").alias(NBR), "distance"))


def _knn_places(pts: DataFrame, columns: Sequence[str], k: int, keys: Sequence[str]) -> DataFrame:
    """:func:`knn` for points (``keys``, ``_id``, ``columns``) of which no two share a place.

    A key's first level
    uses cells of ``extent * (k / n)^(1/d)``, the side that would hold about
    ``k`` of its ``n`` points if they were spread evenly over its extent (its
    largest coordinate range), shrunk by ``(k / m)^(1/d)`` when the fullest such
    cell holds ``m > k`` points; each further level doubles the side, and the
    level whose side reaches the extent settles every remaining point.
    """
    keys, columns = list(keys), list(columns)
    d = len(columns)
    stats = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.greatest(*[F.max(c) - F.min(c) for c in columns], F.lit(0.0)).alias("_extent"),
        *[F.min(c).alias(f"_min{i}") for i, c in enumerate(columns)])
    start = F.least(F.lit(1.0), F.pow(F.lit(float(k)) / F.col("_n"), F.lit(1.0 / d)))
    stats = stats.withColumn("_even", F.col("_extent") * start)
    # The points are a small per-key table at the end of a long lineage; store
    # them once so that every level starts from the stored copy.
    pts = (pts.join(stats, keys, "inner") if keys else pts.crossJoin(stats)).checkpoint()
    origin = [F.col(f"_min{i}") for i in range(d)]
    # Crowded regions: shrink the first side until the fullest cell of even
    # spacing would hold about k points, so a hot spot is split into small
    # cells from the start instead of being compared all against all.
    cells = [f"_cell{i}" for i in range(d)]
    fullest = (_with_cells(pts, columns, F.col("_even") + F.lit(1e-12), origin)
               .groupBy(*keys, *cells).agg(F.count(F.lit(1)).alias("_occ"))
               .groupBy(*keys).agg(F.max("_occ").alias("_occ")))
    shrink = F.least(F.lit(1.0), F.pow(F.lit(float(k)) / F.col("_occ"), F.lit(1.0 / d)))
    sides = (fullest.withColumn("_s0", shrink)
             .select(*keys, "_s0"))
    pts = (pts.join(sides, keys, "inner") if keys else pts.crossJoin(sides))
    pts = (pts.withColumn("_s0", F.col("_even") * F.col("_s0"))
           .withColumn("_last", F.when(F.col("_extent") > 0,
                                       F.ceil(F.log2(F.col("_extent") / F.col("_s0")))).otherwise(0))
           .checkpoint())
    last = pts.agg(F.max("_last")).first()[0] or 0
    pending = pts.select(*keys, ID)
    found: DataFrame | None = None
    point = Window.partitionBy(*keys, ID)
    by_point = point.orderBy("distance", NBR)
    for level in range(int(last) + 1):
        side = F.col("_s0") * F.lit(float(1 << level)) * F.lit(1.000001) + F.lit(1e-12)
        cell_pts = _with_cells(pts.withColumn("_side", side), columns, F.col("_side"), origin)
        probe = cell_pts.join(pending, [*keys, ID], "left_semi")
        cand = _grid_candidates(probe, cell_pts, columns, keys)
        meta = cell_pts.select(*keys, ID, "_n", "_side", "_last")
        top = (cand.withColumn("rank", F.row_number().over(by_point))
               .withColumn("_n_cand", F.count(F.lit(1)).over(point))
               .filter(F.col("rank") <= k)
               .withColumn("_dk", F.max("distance").over(point))
               .join(meta, [*keys, ID], "inner"))
        final = ((F.col("_n_cand") >= F.col("_n")) | (F.lit(level) >= F.col("_last"))
                 | ((F.col("_n_cand") >= k) & (F.col("_dk") <= F.col("_side"))))
        level_rows = top.filter(final).select(*keys, ID, "rank", NBR, "distance").checkpoint()
        found = level_rows if found is None else found.unionByName(level_rows)
        if level == last:
            break
        pending = pending.join(level_rows.select(*keys, ID), [*keys, ID], "left_anti").checkpoint()
        if pending.isEmpty():
            break
    return found.withColumn("rank", F.col("rank").cast("int"))


def nearest(points: DataFrame, columns: Sequence[str], k: int = 5, keys: Sequence[str] = ("plant_id",),
            id_col: str = "inverter_id") -> DataFrame:
    """``knn`` with the id columns named ``id_col`` and ``neighbor_id``."""
    return knn(points, columns, k, keys, id_col).select(
        *keys, F.col(ID).alias(id_col), "rank", F.col(NBR).alias("neighbor_id"), "distance")


def knn_vote(points: DataFrame, columns: Sequence[str], label_col: str = "label", k: int = 5,
             keys: Sequence[str] = ("plant_id",), id_col: str = "inverter_id") -> DataFrame:
    """In-sample majority vote of each point's ``k`` nearest labels (itself included).

    The label with most votes wins, the smaller label on a tie.
    """
    keys = list(keys)
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select(*keys, id_col, label_col, *columns).checkpoint()
    nn = knn(points, columns, k, keys, id_col)
    labels = points.select(*keys, F.col(id_col).alias(NBR), F.col(label_col).alias("_vote"))
    votes = (nn.join(labels, [*keys, NBR], "inner")
             .groupBy(*keys, ID, "_vote").agg(F.count(F.lit(1)).alias("_votes")))
    best = (votes.groupBy(*keys, ID)
            .agg(F.min_by("_vote", F.struct(-F.col("_votes"), F.col("_vote"))).alias("predicted")))
    return (points.select(*keys, F.col(id_col).alias(ID), F.col(label_col).alias("label"))
            .join(best, [*keys, ID], "left")
            .select(*keys, F.col(ID).alias(id_col), F.col("label").cast("int").alias("label"),
                    F.col("predicted").cast("int").alias("predicted")))


# --- density clustering ------------------------------------------------------

def connected_components(edges: DataFrame, vertices: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Smallest vertex id of each vertex's component, as ``_label``.

    ``vertices`` has ``keys`` and ``_id``; ``edges`` has ``keys``, ``_id`` and
    ``_nbr`` in either direction. A vertex without edges labels itself.
    """
    keys = list(keys)
    linked = star_components(edges, keys, ID, NBR).select(*keys, F.col("node").alias(ID), F.col("root").alias("_label"))
    return (vertices.select(*keys, ID).join(linked, [*keys, ID], "left")
            .withColumn("_label", F.coalesce("_label", ID))).checkpoint()


def _dense_index(labels: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Number the distinct values of ``col`` per key from 0 in ascending order."""
    keys = list(keys)
    distinct = labels.select(*keys, col).distinct()
    if keys:
        w = Window.partitionBy(*keys).orderBy(col)
        return distinct.withColumn(out, (F.dense_rank().over(w) - 1).cast("int"))
    # Ranges of values are numbered on their own; only their sizes meet to give each range its start.
    ranged = (distinct.repartitionByRange(col).withColumn("_range", F.spark_partition_id())).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(col)) - 1
    return (ranged.withColumn("_place", place).join(sizes.select("_range", before.alias("_start")), "_range", "inner")
            .select(col, (F.col("_start") + F.col("_place")).cast("int").alias(out)))


def _shift_to_neighbour_cells(df: DataFrame, d: int, side: float, eps: float, skip_own: bool) -> DataFrame:
    """One row per cell that can hold a point within ``eps`` of a point in the row's own cell.

    Offsets come from one small ``explode(sequence(-r, r))`` per dimension. After
    each, those are kept for which the smallest distance between the two cells is
    still at most ``eps`` (with a hair of slack for rounding), so the set is exact.
    The hint keeps these rows from being broadcast, as in :func:`_around`.
    """
    reach = math.floor(eps / side) + 1
    df = df.withColumns({"_gap": F.lit(0.0), "_moved": F.lit(False)})
    for i in range(d):
        offset = F.col("_o")
        step = F.greatest(F.abs(offset) - F.lit(1), F.lit(0)).cast("double")
        df = (df.withColumn("_o", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
              .withColumns({"_gap": F.col("_gap") + step * step, "_moved": F.col("_moved") | (offset != 0),
                            f"_cell{i}": F.col(f"_cell{i}") + offset})
              .filter(F.col("_gap") * F.lit(side * side) <= F.lit(eps * eps * (1 + 1e-9))))
    return (df.filter("_moved") if skip_own else df).drop("_o", "_gap", "_moved").hint("merge")


def _offset_candidates(probe: DataFrame, build: DataFrame, columns: Sequence[str], keys: Sequence[str],
                       side: float, eps: float, skip_own: bool) -> DataFrame:
    """Pairs of a probe point and a build point in cells that can lie within ``eps``, with their distance."""
    d = len(columns)
    exploded = _shift_to_neighbour_cells(probe, d, side, eps, skip_own)
    cells = [f"_cell{i}" for i in range(d)]
    a, b = exploded.alias("a"), build.alias("b")
    cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*keys, *cells]]
    return a.join(b, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in keys], F.col(f"a.{ID}").alias(ID), F.col(f"b.{ID}").alias(NBR),
        _distance(columns).alias("distance"))


def dbscan(points: DataFrame, columns: Sequence[str], eps: float = 1.5, min_samples: int = 3,
           keys: Sequence[str] = ("plant_id",), id_col: str = "inverter_id") -> DataFrame:
    """Density clustering per key: ``keys``, ``id_col``, ``label`` and ``role``.

    A core point has at least ``min_samples`` points within ``eps`` (itself
    included). Linked cores form clusters numbered from 0 by their smallest
    core id; a non-core point next to a core joins the lowest-numbered
    adjacent cluster (border); the rest are noise with label -1.

    Cells have side ``eps / sqrt(d)``, so any two points of one cell lie within
    ``eps``. Hence a cell with ``min_samples`` points is all core and its cores
    are linked without comparing them, which keeps crowded regions from
    turning into all-pairs work. Points of sparse cells ask k-d trees of the
    adjacent cells of side ``eps`` how many points are near, up to
    ``min_samples``, and which cluster is the lowest: one answer per cell, however
    many points lie beside them. Two core cells are linked if some pair of their
    cores is within ``eps``: their extreme cores along each axis are tried first,
    and only for cell pairs that this leaves in different clusters do the cores
    near the other cell look for one, so the result stays exact.
    """
    keys, columns = list(keys), list(columns)
    d = len(columns)
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    side = eps / math.sqrt(d) * (1 - 1e-9)
    cells = [f"_cell{i}" for i in range(d)]
    pts = _with_cells(_prepare(points, columns, keys, id_col), columns, F.lit(side))
    occupancy = pts.groupBy(*keys, *cells).agg(F.count(F.lit(1)).alias("_occ"))
    pts = pts.join(occupancy, [*keys, *cells], "inner").checkpoint()

    # Core test: crowded cells are core outright; points of sparse cells count their neighbours up to min_samples.
    coarse = _with_cells(pts.select(*keys, ID, *columns, "_occ"), columns, F.lit(float(eps)))
    counted = near_points(_around(coarse.filter(F.col("_occ") < min_samples), d), coarse, [*keys, *cells], columns, eps, ID,
                          limit=min_samples)
    sparse_core = (counted.groupBy(*keys, ID).agg(F.sum("_count").alias("_n_eps"))
                   .filter(F.col("_n_eps") >= min_samples).select(*keys, ID, F.lit(True).alias("_sc")))
    flagged = (pts.join(sparse_core, [*keys, ID], "left")
               .withColumn("_core", (F.col("_occ") >= min_samples) | F.coalesce(F.col("_sc"), F.lit(False)))
               .drop("_sc")).checkpoint()
    cores = flagged.filter("_core")

    # Core cells, each named by its smallest core id.
    cell_ids = cores.groupBy(*keys, *cells).agg(F.min(ID).alias("_cell_id"))
    cores = cores.join(cell_ids, [*keys, *cells], "inner").checkpoint()
    point = F.struct(*[F.col(c) for c in columns])
    reps = cores.groupBy(*keys, *cells, "_cell_id").agg(F.array_distinct(F.array(
        *[F.min_by(point, F.col(c)) for c in columns],
        *[F.max_by(point, F.col(c)) for c in columns])).alias("_reps"))
    rep_pts = reps.select(*keys, *cells, F.col("_cell_id").alias(ID), F.explode("_reps").alias("_r")).select(
        *keys, *cells, ID, *[F.col(f"_r.{c}").alias(c) for c in columns])
    rep_pairs = (_offset_candidates(rep_pts, rep_pts, columns, keys, side, eps, skip_own=True)
                 .filter((F.col(ID) < F.col(NBR)) & (F.col("distance") <= F.lit(float(eps))))
                 .select(*keys, ID, NBR).distinct())
    # Core cell pairs the extreme cores did not link are compared by all their cores.
    # Pairs that the extreme cores already put into one component need no comparison.
    cell_vertices = cell_ids.select(*keys, F.col("_cell_id").alias(ID))
    rep_pairs = rep_pairs.checkpoint()
    part = connected_components(rep_pairs, cell_vertices, keys)
    far_part = part.select(*keys, F.col(ID).alias(NBR), F.col("_label").alias("_far"))
    open_pairs = (_cell_pairs(cell_ids, keys, cells, side, eps).join(part, [*keys, ID], "inner")
                  .join(far_part, [*keys, NBR], "inner").filter(F.col("_label") != F.col("_far"))
                  .select(*keys, ID, NBR)).checkpoint()
    if open_pairs.isEmpty():
        comp = part
    else:
        links = rep_pairs.unionByName(_close_cells(open_pairs, cores, columns, keys, eps))
        comp = connected_components(links, cell_vertices, keys)
    numbers = _dense_index(comp, keys, "_label", "_cluster")
    cell_cluster = (comp.join(numbers, [*keys, "_label"], "inner")
                    .select(*keys, F.col(ID).alias("_cell_id"), "_cluster"))
    core_labels = cores.join(cell_cluster, [*keys, "_cell_id"], "inner").select(*keys, ID, "_cluster", *columns)

    # Border points: non-core points (all in sparse cells) next to a core.
    core_labels = core_labels.checkpoint()
    labelled = _with_cells(core_labels, columns, F.lit(float(eps)))
    lone = _with_cells(flagged.filter(~F.col("_core")).select(*keys, ID, *columns), columns, F.lit(float(eps)))
    border = (near_points(_around(lone, d), labelled, [*keys, *cells], columns, eps, ID, label="_cluster")
              .groupBy(*keys, ID).agg(F.min("_lowest").alias("_border_cluster")))
    core_labels = core_labels.drop(*columns)
    out = flagged.join(core_labels, [*keys, ID], "left").join(border, [*keys, ID], "left")
    label = F.coalesce(F.col("_cluster"), F.col("_border_cluster"), F.lit(-1)).cast("int")
    role = (F.when(F.col("_core"), F.lit("core"))
            .when(F.col("_border_cluster").isNotNull(), F.lit("border")).otherwise(F.lit("noise")))
    return out.select(*keys, F.col(ID).alias(id_col), label.alias("label"), role.alias("role"))


def _cell_pairs(cell_ids: DataFrame, keys: Sequence[str], cells: Sequence[str], side: float, eps: float
                ) -> DataFrame:
    """Ordered pairs ``(_id < _nbr)`` of distinct core cells that can hold points within ``eps``."""
    shifted = _shift_to_neighbour_cells(cell_ids, len(cells), side, eps, skip_own=True)
    a = shifted.select(*keys, *cells, F.col("_cell_id").alias(ID))
    b = cell_ids.select(*keys, *cells, F.col("_cell_id").alias(NBR))
    return a.join(b, [*keys, *cells], "inner").filter(F.col(ID) < F.col(NBR)).select(*keys, ID, NBR)


def _close_cells(pairs: DataFrame, cores: DataFrame, columns: Sequence[str], keys: Sequence[str], eps: float
                 ) -> DataFrame:
    """Those of the given pairs of core cells that have cores within ``eps`` of each other.

    The first cell's cores that lie within ``eps`` of the box around the other
    cell's cores ask a k-d tree of the other cell for one that is near. Equal cores
    ask once.
    """
    places = cores.groupBy(*keys, "_cell_id", *columns).agg(F.min(ID).alias("_first"))
    boxes = places.groupBy(*keys, F.col("_cell_id").alias(NBR)).agg(*[F.min(c).alias(f"_lo_{c}") for c in columns],
                                                                    *[F.max(c).alias(f"_hi_{c}") for c in columns])
    gap = F.lit(0.0)
    for c in columns:
        beyond = F.greatest(F.col(f"_lo_{c}") - F.col(c), F.col(c) - F.col(f"_hi_{c}"), F.lit(0.0))
        gap = gap + beyond * beyond
    asking = (pairs.join(places.select(*keys, F.col("_cell_id").alias(ID), *columns), [*keys, ID], "inner")
              .join(boxes, [*keys, NBR], "inner").filter(gap <= F.lit(eps * eps * (1 + 1e-9)))
              .select(*keys, ID, NBR, *columns))
    asked = (places.select(*keys, F.col("_cell_id").alias(NBR), F.col("_first").alias(ID), *columns)
             .join(pairs.select(*keys, NBR).distinct(), [*keys, NBR], "left_semi"))
    return near_points(asking, asked, [*keys, NBR], columns, eps, ID, limit=1).select(*keys, ID, NBR)


# Reference SQL (DuckDB): the neighbour queries over complete standardized profiles, by brute force.
def _pairs_sql(body: str) -> str:
    from fleetspark.operators.cleaning import with_clean
    from fleetspark.operators.profiles import _STANDARDIZED_SQL
    return with_clean(", " + _STANDARDIZED_SQL + """,
pts AS (SELECT * FROM z WHERE z_ac_power IS NOT NULL AND z_dc_current IS NOT NULL
                          AND z_dc_voltage IS NOT NULL AND z_efficiency IS NOT NULL),
pairs AS (
  SELECT a.plant_id, a.inverter_id, b.inverter_id AS neighbor_id,
         sqrt((a.z_ac_power - b.z_ac_power) ** 2 + (a.z_dc_current - b.z_dc_current) ** 2
              + (a.z_dc_voltage - b.z_dc_voltage) ** 2 + (a.z_efficiency - b.z_efficiency) ** 2) AS distance
  FROM pts a JOIN pts b ON a.plant_id = b.plant_id
)
""" + body)


RADIUS_NEIGHBORS_SQL = _pairs_sql("SELECT * FROM pairs WHERE distance <= 1.5")

NEAREST_NEIGHBORS_SQL = _pairs_sql("""
SELECT plant_id, inverter_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY inverter_id ORDER BY distance, neighbor_id) AS rank FROM pairs
) WHERE rank <= 5
""")
