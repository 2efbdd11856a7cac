"""Why inverters deliver less than their plant's benchmark, and what missing readings would have said.

Both questions compare an inverter with its plant slot by slot. A slot is five
minutes; within one, an inverter's value is the mean of its readings. Most slots
without a reading never become rows: what a plant had in a month or day, less what
lies beside an inverter's own readings, is what the inverter missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.columns import INTERVAL_MINUTES, dc_power_kw, interval_energy_mwh
from fleetspark.operators.cleaning import with_clean
from fleetspark.operators.energy import annotate_cohorts
from fleetspark.sources.tables import BENCHMARK, PLANT_OUTPUT

_BENCH = f"in_{BENCHMARK}"


def slot_values(t: DataFrame, members: DataFrame) -> DataFrame:
    """One row per inverter and slot with its mean values, cohort flags and ``b``, the plant's mean benchmark power."""
    slot = F.window("measured_on", f"{INTERVAL_MINUTES} minutes")["start"]
    means = (t.groupBy("plant_id", "inverter_id", slot.alias("slot"))
             .agg(*[F.avg(c).alias(c) for c in ("dc_current", "dc_voltage", "ac_power")]))
    bench = F.avg(F.when(F.col(_BENCH), F.col("ac_power"))).over(Window.partitionBy("plant_id", "slot"))
    return annotate_cohorts(means, members).withColumn("b", bench)


def _energy(kw: Column) -> Column:
    return F.round(interval_energy_mwh(F.coalesce(kw, F.lit(0.0))), 9)


def loss_causes(t: DataFrame, members: DataFrame, inverters: DataFrame) -> DataFrame:
    """Per inverter and month: its shortfall against the plant's benchmark, split by cause.

    Only slots in which a benchmark inverter reported count. ``missing_mwh`` is what
    the benchmark delivered while the inverter reported no AC power. Elsewhere the
    benchmark's ratio of AC to DC energy in that month tells the inverter's low DC
    input (``input_mwh``) from its poor conversion (``conversion_mwh``); without DC
    values or a ratio the cause is unknown. ``loss_mwh`` is the sum. Parts are
    negative where an inverter did better than the benchmark. Every inverter has a
    row for each month in which its plant has such slots.
    """
    month = F.trunc("slot", "month").alias("month")
    ac, b, dc = F.col("ac_power"), F.col("b"), F.col("dc_kw")
    slots = slot_values(t, members).withColumn("dc_kw", dc_power_kw()).filter(b.isNotNull())
    both = ac.isNotNull() & dc.isNotNull()
    sums = {"b_ac": F.when(ac.isNotNull(), b), "ac": ac, "b_both": F.when(both, b), "ac_both": F.when(both, ac),
            "dc_both": F.when(both, dc)}
    own = slots.groupBy("plant_id", "inverter_id", month).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for n, c in sums.items()], F.max(_BENCH).alias(_BENCH))
    bench = F.col(_BENCH)
    of_dc = F.sum(F.when(bench, F.col("dc_both")))
    ratio = own.groupBy("plant_id", "month").agg(F.when(of_dc != 0, F.sum(F.when(bench, F.col("ac_both"))) / of_dc).alias("r"))
    # The benchmark's power counts once for each slot of the plant.
    plant = (slots.groupBy("plant_id", "slot").agg(F.max("b").alias("b")).groupBy("plant_id", month).agg(F.sum("b").alias("b_all"))
             .join(ratio, ["plant_id", "month"], "inner"))
    out = (inverters.select("plant_id", "inverter_id").distinct().join(plant, "plant_id", "inner")
           .join(own.drop(_BENCH), ["plant_id", "inverter_id", "month"], "left").fillna(0.0, list(sums)))
    c, r = F.col, F.col("r")
    known = lambda x, otherwise: F.when(r.isNotNull(), x).otherwise(otherwise)
    return out.select(
        "plant_id", "inverter_id", "month", _energy(c("b_all") - c("ac")).alias("loss_mwh"),
        _energy(c("b_all") - c("b_ac")).alias("missing_mwh"),
        _energy(known(c("b_ac") - c("b_both") - c("ac") + c("ac_both"), c("b_ac") - c("ac"))).alias("unknown_mwh"),
        _energy(known(c("b_both") - r * c("dc_both"), F.lit(0.0))).alias("input_mwh"),
        _energy(known(r * c("dc_both") - c("ac_both"), F.lit(0.0))).alias("conversion_mwh"))


def energy_with_estimates(t: DataFrame, members: DataFrame, fits: DataFrame) -> DataFrame:
    """Per plant and day: its energy with every missing AC reading estimated.

    A plant-output inverter counts in every slot of its plant from its own first to
    its own last one. Without AC power it counts what its conversion line (``fits``,
    see :func:`fleetspark.operators.regression.linear_fit`) makes of its DC values, else the
    benchmark's power times the inverter's usual share of it. ``n_unfilled`` counts
    the slots for which neither is known.
    """
    c, zero = F.col, F.lit(0.0)
    key, day = ["plant_id", "inverter_id"], F.to_date("slot").alias("day")
    slots = slot_values(t, members)
    # What the plant had by slot: slots, those with a benchmark, and its power. Totals of a day run up to each slot.
    plant = (slots.groupBy("plant_id", "slot").agg(F.max("b").alias("b"))
             .select("plant_id", "slot", day, F.lit(1).alias("n"), c("b").isNotNull().cast("int").alias("n_b"),
                     F.coalesce("b", zero).alias("sum_b")))
    counts = ("n", "n_b", "sum_b")
    in_day = Window.partitionBy("plant_id", "day").orderBy("slot")
    running = plant.select("plant_id", "slot", "day", *[(F.sum(x).over(in_day) - c(x)).alias(f"before_{x}") for x in counts],
                           *[F.sum(x).over(in_day).alias(f"until_{x}") for x in counts])
    days = plant.groupBy("plant_id", "day").agg(*[F.sum(x).alias(x) for x in counts])

    output = slots.filter(c(f"in_{PLANT_OUTPUT}"))
    shares = output.groupBy(*key).agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.sum(F.when(c("b").isNotNull(), c("ac_power"))).alias("_ac"),
        F.sum(F.when(c("ac_power").isNotNull(), c("b"))).alias("_b"))
    shares = shares.select(*key, "first", "last", F.when(c("_b") != 0, c("_ac") / c("_b")).alias("share"))
    at = lambda slot, kind: running.select("plant_id", c("slot").alias(slot), *[c(f"{kind}_{x}") for x in counts])
    spans = (shares.join(at("first", "before"), ["plant_id", "first"], "inner").join(at("last", "until"), ["plant_id", "last"], "inner"))

    line = F.greatest(c("intercept") + c("coef_current") * c("dc_current") + c("coef_voltage") * c("dc_voltage"), zero)
    modelled = F.when(c("intercept").isNotNull() & c("dc_current").isNotNull() & c("dc_voltage").isNotNull(), line)
    lacking = c("ac_power").isNull() & c("_model").isNull()
    own = (output.join(fits.select(*key, "intercept", "coef_current", "coef_voltage"), key, "left").withColumn("_model", modelled)
           .groupBy(*key, day).agg(
               F.sum("ac_power").alias("measured"), F.sum(F.when(c("ac_power").isNull(), c("_model"))).alias("modelled"),
               # Slots for which the inverter needs no peer.
               F.count(F.when(~lacking, 1)).alias("own_n"), F.count(F.when(~lacking, c("b"))).alias("own_n_b"),
               F.sum(F.when(~lacking, c("b"))).alias("own_sum_b")))
    first, last = F.to_date("first") == c("day"), F.to_date("last") == c("day")
    open_ = {x: F.when(last, c(f"until_{x}")).otherwise(c(x)) - F.when(first, c(f"before_{x}")).otherwise(F.lit(0))
             - F.coalesce(f"own_{x}", F.lit(0)) for x in counts}
    per_day = (spans.join(days, "plant_id", "inner").filter(c("day").between(F.to_date("first"), F.to_date("last")))
               .join(own, [*key, "day"], "left")
               .select("plant_id", "day", "measured", "modelled", "share", *[x.alias(f"open_{n}") for n, x in open_.items()]))
    filled = c("share").isNotNull()
    sums = per_day.groupBy("plant_id", "day").agg(
        F.sum("measured").alias("measured"), F.sum("modelled").alias("modelled"),
        F.sum(F.when(filled & (c("open_n_b") > 0), c("share") * c("open_sum_b"))).alias("peer"),
        F.sum(c("open_n") - F.when(filled, c("open_n_b")).otherwise(0)).alias("n_unfilled"))
    total = F.coalesce("measured", zero) + F.coalesce("modelled", zero) + F.coalesce("peer", zero)
    return (days.select("plant_id", "day").join(sums, ["plant_id", "day"], "left")
            .select("plant_id", "day", *[_energy(c(k)).alias(f"{k}_mwh") for k in ("measured", "modelled", "peer")],
                    _energy(total).alias("total_mwh"), F.coalesce("n_unfilled", F.lit(0)).cast("long").alias("n_unfilled")))


_SLOTS_SQL = """
, s AS (
  SELECT plant_id, inverter_id, time_bucket(INTERVAL 5 MINUTE, measured_on) AS slot, avg(ac_power) AS ac,
         avg(dc_current) AS i, avg(dc_voltage) AS u, avg(dc_current) * avg(dc_voltage) / 1000 AS dc
  FROM t GROUP BY ALL
),
bench AS (SELECT DISTINCT plant_id, inverter_id FROM cohort_members WHERE cohort = 'benchmark'),
b AS (SELECT plant_id, slot, avg(ac) AS b FROM s SEMI JOIN bench USING (plant_id, inverter_id) GROUP BY ALL HAVING b IS NOT NULL)
"""

# Loss causes slot by slot, with a row for every inverter and counted slot of its plant (DuckDB).
LOSS_CAUSES_SQL = with_clean(_SLOTS_SQL + """
, r AS (
  SELECT plant_id, date_trunc('month', slot) AS month, CASE WHEN sum(dc) <> 0 THEN sum(ac) / sum(dc) END AS r
  FROM s SEMI JOIN bench USING (plant_id, inverter_id) WHERE ac IS NOT NULL AND dc IS NOT NULL GROUP BY ALL
),
x AS (
  SELECT n.plant_id, n.inverter_id, date_trunc('month', b.slot) AS month, b, ac, dc, r
  FROM (SELECT DISTINCT plant_id, inverter_id FROM inverters) n JOIN b USING (plant_id)
  LEFT JOIN s ON s.plant_id = n.plant_id AND s.inverter_id = n.inverter_id AND s.slot = b.slot
  LEFT JOIN r ON r.plant_id = n.plant_id AND r.month = date_trunc('month', b.slot)
),
c AS (
  SELECT plant_id, inverter_id, month, CASE WHEN ac IS NULL THEN b ELSE 0 END AS missing,
         CASE WHEN ac IS NOT NULL AND (dc IS NULL OR r IS NULL) THEN b - ac ELSE 0 END AS unknown,
         CASE WHEN ac IS NOT NULL AND dc IS NOT NULL AND r IS NOT NULL THEN b - r * dc ELSE 0 END AS input,
         CASE WHEN ac IS NOT NULL AND dc IS NOT NULL AND r IS NOT NULL THEN r * dc - ac ELSE 0 END AS conversion
  FROM x
)
SELECT plant_id, inverter_id, CAST(month AS DATE) AS month,
       round(sum(missing + unknown + input + conversion) * 5 / 60000, 9) AS loss_mwh,
       round(sum(missing) * 5 / 60000, 9) AS missing_mwh, round(sum(unknown) * 5 / 60000, 9) AS unknown_mwh,
       round(sum(input) * 5 / 60000, 9) AS input_mwh, round(sum(conversion) * 5 / 60000, 9) AS conversion_mwh
FROM c GROUP BY ALL
""")

# Estimated energy with a row for every inverter and slot of its plant within its own history (DuckDB).
ENERGY_WITH_ESTIMATES_SQL = with_clean(_SLOTS_SQL + """
, f AS (
  SELECT inverter_id, count(*) AS n, var_pop(dc_current) AS vi, var_pop(dc_voltage) AS vu, covar_pop(dc_current, dc_voltage) AS iu,
         covar_pop(dc_current, ac_power) AS ia, covar_pop(dc_voltage, ac_power) AS ua, avg(dc_current) AS mi, avg(dc_voltage) AS mu,
         avg(ac_power) AS ma, min(dc_current) < max(dc_current) AND min(dc_voltage) < max(dc_voltage) AS varies
  FROM t WHERE dc_current IS NOT NULL AND dc_voltage IS NOT NULL AND ac_power IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT inverter_id, (vu * ia - iu * ua) / (vi * vu - iu * iu) AS ci, (vi * ua - iu * ia) / (vi * vu - iu * iu) AS cu, mi, mu, ma
  FROM f WHERE n >= 3 AND varies AND vi * vu - iu * iu > 1e-10 * vi * vu
),
o AS (SELECT DISTINCT plant_id, inverter_id FROM cohort_members WHERE cohort = 'plant_output'),
q AS (
  SELECT plant_id, inverter_id, min(slot) AS first, max(slot) AS last,
         CASE WHEN sum(CASE WHEN ac IS NOT NULL THEN b END) <> 0
              THEN sum(CASE WHEN b IS NOT NULL THEN ac END) / sum(CASE WHEN ac IS NOT NULL THEN b END) END AS share
  FROM s SEMI JOIN o USING (plant_id, inverter_id) LEFT JOIN b USING (plant_id, slot) GROUP BY ALL
),
p AS (SELECT DISTINCT plant_id, slot FROM s),
x AS (
  SELECT p.plant_id, CAST(p.slot AS DATE) AS day, s.ac,
         greatest(0, ma + ci * (s.i - mi) + cu * (s.u - mu)) AS model, ma, b * share AS peer
  FROM p JOIN q ON q.plant_id = p.plant_id AND p.slot BETWEEN q.first AND q.last
  LEFT JOIN s ON s.plant_id = p.plant_id AND s.inverter_id = q.inverter_id AND s.slot = p.slot
  LEFT JOIN l ON l.inverter_id = q.inverter_id AND s.i IS NOT NULL AND s.u IS NOT NULL
  LEFT JOIN b ON b.plant_id = p.plant_id AND b.slot = p.slot
),
y AS (
  SELECT plant_id, day, coalesce(ac, 0) AS measured, CASE WHEN ac IS NULL AND ma IS NOT NULL THEN model ELSE 0 END AS modelled,
         CASE WHEN ac IS NULL AND ma IS NULL THEN coalesce(peer, 0) ELSE 0 END AS peer,
         CASE WHEN ac IS NULL AND ma IS NULL AND peer IS NULL THEN 1 ELSE 0 END AS unfilled
  FROM x
)
SELECT d.plant_id, d.day, round(coalesce(sum(measured), 0) * 5 / 60000, 9) AS measured_mwh,
       round(coalesce(sum(modelled), 0) * 5 / 60000, 9) AS modelled_mwh, round(coalesce(sum(peer), 0) * 5 / 60000, 9) AS peer_mwh,
       round(coalesce(sum(measured + modelled + peer), 0) * 5 / 60000, 9) AS total_mwh,
       CAST(coalesce(sum(unfilled), 0) AS BIGINT) AS n_unfilled
FROM (SELECT DISTINCT plant_id, CAST(slot AS DATE) AS day FROM p) d LEFT JOIN y USING (plant_id, day) GROUP BY ALL
""")
