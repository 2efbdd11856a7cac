"""Loading a plant's wide 5-minute export into long telemetry.

A wide export has a text ``measured_on`` column and, per inverter, value
columns named ``inv_NN_<channel>_...``. The loader reads the file's column
names from its footer, declares the schema explicitly (text stamp, every
value column DOUBLE), maps each name to ``(inverter_no, channel)`` and turns
each row into one row per inverter with a single ``explode`` - a narrow
transformation with no shuffle. Rows that share a timestamp are then merged
by one aggregation keyed by ``(measured_on, inverter_no)``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.columns import CHANNEL_BOUNDS, CHANNELS, valid_value

STAMP = "measured_on"
# Accepted stamp layouts: yyyy-MM-dd HH:mm:ss and yyyy-MM-dd'T'HH:mm:ss.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
_PREFIX = re.compile(r"^inv_(\d+)_")


def _export_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType() if n == STAMP else T.DoubleType()) for n in names])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide export (Parquet, or CSV when the path ends in ``.csv``) with an explicit schema.

    The column names come from the Parquet footer or the CSV header line; the
    stamp is read as text and every other column as DOUBLE, so a cell that is
    not a number becomes NULL instead of turning the column into text.
    """
    if path.lower().endswith(".csv"):
        return read_export_csv(spark, path)
    names = spark.read.parquet(path).columns
    return spark.read.schema(_export_schema(names)).parquet(path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV export with a header line; empty cells and 'NaN' become NULL and NaN."""
    names = spark.read.option("header", True).csv(path).columns
    return (spark.read.option("header", True).option("mode", "PERMISSIVE").option("nanValue", "NaN")
            .schema(_export_schema(names)).csv(path))


def channel_columns(columns: Sequence[str]) -> dict[int, dict[str, str]]:
    """``inverter_no -> channel -> column``; the first matching column in order wins."""
    found: dict[int, dict[str, str]] = {}
    for name in columns:
        m = _PREFIX.match(name)
        if not m:
            continue
        no = int(m.group(1))
        for ch in CHANNELS:
            if ch in name:
                found.setdefault(no, {}).setdefault(ch, name)
                break
    return found


def parsed_stamp(c: str = STAMP):
    """The stamp as TIMESTAMP_NTZ when it has an accepted layout, else NULL."""
    ok = F.col(c).rlike(STAMP_PATTERN)
    return F.when(ok, F.expr(f"try_cast(replace({c}, 'T', ' ') AS TIMESTAMP_NTZ)"))


def tagged_columns(columns: Sequence[str], inverters: DataFrame) -> dict[int, dict[str, str]]:
    """``inverter_id -> channel -> column`` by the inverters' sensor tags.

    A column that no inverter or several inverters claim is left out. Only tags
    that name a column of this export are collected.
    """
    tags = (inverters.select("inverter_id", F.explode("sensor_tags").alias("tag")).distinct()
            .join(inverters.sparkSession.createDataFrame([(c,) for c in columns], "tag string"), "tag", "left_semi"))
    owners: dict[str, set[int]] = {}
    for r in tags.collect():
        owners.setdefault(r.tag, set()).add(r.inverter_id)
    found: dict[int, dict[str, str]] = {}
    for name in columns:
        channel = next((ch for ch in CHANNELS if ch in name), None)
        if channel and len(owners.get(name, ())) == 1:
            found.setdefault(next(iter(owners[name])), {}).setdefault(channel, name)
    return found


def export_columns(inverters: DataFrame) -> DataFrame:
    """``plant_id, inverter_id, channel, column_name, place``: the value columns of each plant's export.

    A sensor tag names a column if it holds exactly one channel's name and only one
    inverter of the plant lists it; of several for one channel the first counts.
    Places count from 1 by inverter and channel.
    """
    tags = (inverters.select("plant_id", "inverter_id", F.posexplode("sensor_tags").alias("_n", "column_name"))
            .filter(F.col("column_name").isNotNull())
            .withColumn("_named", F.filter(F.array(*[F.lit(c) for c in CHANNELS]), lambda c: F.contains("column_name", c)))
            .filter(F.size("_named") == 1))
    owners = Window.partitionBy("plant_id", "column_name")
    own = tags.withColumn("_alone", F.min("inverter_id").over(owners) == F.max("inverter_id").over(owners)).filter("_alone")
    first = own.groupBy("plant_id", "inverter_id", F.col("_named")[0].alias("channel")).agg(F.min_by("column_name", "_n").alias("column_name"))
    return first.withColumn("place", F.row_number().over(Window.partitionBy("plant_id").orderBy("inverter_id", "channel")))


def write_exports(t: DataFrame, inverters: DataFrame, path: str) -> DataFrame:
    """Write each plant's telemetry as one wide CSV file with a header, replacing what was at ``path``.

    The file of plant 7 lies in the folder ``export=7.csv``, which :func:`read_export`
    takes as it is. Rows are in time order and missing values empty; plants without
    telemetry have no file. Returns ``plant_id, column_name, inverter_id, channel, n_values,
    value_sum`` for every column written.
    """
    columns = export_columns(inverters).join(t.select("plant_id").distinct(), "plant_id", "left_semi")
    quoted = F.when(F.col("column_name").rlike('[",\\r\\n]'), F.concat(F.lit('"'), F.replace("column_name", F.lit('"'), F.lit('""')), F.lit('"')))
    names = F.transform(F.array_sort(F.collect_list(F.struct("place", F.coalesce(quoted, "column_name").alias("name")))),
                        lambda c: F.concat(F.lit(","), c["name"]))
    widths = columns.groupBy("plant_id").agg(F.max("place").alias("width"), F.array_join(names, "").alias("names"))
    plants = (t.select("plant_id").distinct().join(widths, "plant_id", "left")
              .fillna({"width": 0, "names": ""}))
    # Each value brings the commas since the value before it, so empty cells never become rows or array entries.
    places = columns.groupBy("plant_id", "inverter_id").pivot("channel", list(CHANNELS)).agg(F.first("place"))
    cells = F.array(*[F.struct(F.col(f"p.{c}").alias("place"), F.col(f"t.{c}").cast("string").alias("value")) for c in CHANNELS])
    same = (F.col("t.plant_id") == F.col("p.plant_id")) & (F.col("t.inverter_id") == F.col("p.inverter_id"))
    there = F.filter(cells, lambda c: c["place"].isNotNull() & c["value"].isNotNull())
    rows = (t.alias("t").join(places.alias("p"), same, "left")
            .select("t.plant_id", "t.measured_on", F.coalesce(there, F.array()).alias("_cells"))
            .groupBy("plant_id", "measured_on").agg(F.array_sort(F.flatten(F.collect_list("_cells"))).alias("_cells"))
            .join(plants.select("plant_id", "width"), "plant_id", "inner"))
    before = lambda i: F.when(i > 0, F.get("_cells", i - 1)["place"]).otherwise(0)
    values = F.transform("_cells", lambda c, i: F.concat(F.repeat(F.lit(","), c["place"] - before(i)), c["value"]))
    rest = F.repeat(F.lit(","), F.col("width") - F.coalesce(F.get("_cells", F.size("_cells") - 1)["place"], F.lit(0)))
    stamp = F.date_format("measured_on", "yyyy-MM-dd HH:mm:ss")
    lines = rows.select("plant_id", "measured_on", F.concat(stamp, F.array_join(values, ""), rest).alias("value"))
    heads = plants.select("plant_id", F.lit(None).cast("timestamp_ntz").alias("measured_on"),
                          F.concat(F.lit(STAMP), "names").alias("value"))
    (heads.unionByName(lines).withColumn("export", F.concat(F.col("plant_id").cast("string"), F.lit(".csv")))
     .repartition("export").sortWithinPartitions("export", F.col("measured_on").asc_nulls_first())
     .select("export", "value").write.mode("overwrite").partitionBy("export").text(path))
    sums = t.groupBy("plant_id", "inverter_id").agg(*[f(c).alias(f"{n}_{c}") for c in CHANNELS for n, f in (("n", F.count), ("sum", F.sum))])
    of = lambda n: F.coalesce(*[F.when(F.col("channel") == c, F.col(f"{n}_{c}")) for c in CHANNELS], F.lit(0))
    return (columns.join(sums, ["plant_id", "inverter_id"], "left")
            .select("plant_id", "column_name", "inverter_id", "channel", of("n").cast("long").alias("n_values"),
                    of("sum").cast("double").alias("value_sum")))


def long_export(wide: DataFrame, mapping: dict[int, dict[str, str]] | None = None, key: str = "inverter_no",
                key_type: str = "int") -> DataFrame:
    """One row per parsed timestamp and inverter, channels validated, repeated stamps merged.

    ``mapping`` names the column of each inverter's channels; without it the
    inverter numbers in the column names decide.

    A channel without a column is NULL; NaN and out-of-range values are NULL;
    when several rows share a timestamp each channel takes its largest
    non-null value.
    """
    mapping = channel_columns(wide.columns) if mapping is None else mapping
    null = F.lit(None).cast("double")
    per_inverter = F.array(*[
        F.struct(F.lit(no).cast(key_type).alias(key),
                 *[(F.col(f"`{cols[ch]}`") if ch in cols else null).alias(ch) for ch in CHANNELS])
        for no, cols in sorted(mapping.items())])
    rows = (wide.select(parsed_stamp().alias(STAMP), F.explode(per_inverter).alias("_r"))
            .filter(F.col(STAMP).isNotNull())
            .select(STAMP, "_r.*"))
    for ch in CHANNELS:
        lo, hi = CHANNEL_BOUNDS[ch]
        rows = rows.withColumn(ch, valid_value(ch, lo, hi))
    return (rows.groupBy(STAMP, key)
            .agg(*[F.max(ch).alias(ch) for ch in CHANNELS]))


def export_quarantine(wide: DataFrame) -> DataFrame:
    """Rows whose stamp does not parse, with the raw text and the whole row."""
    return (wide.filter(parsed_stamp().isNull())
            .withColumn("raw_measured_on", F.col(STAMP))
            .withColumn("reason", F.lit("unparsed_measured_on")))
