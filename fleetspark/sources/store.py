"""Clean telemetry stored by inverter, so that analyses per inverter need no shuffle.

The table is bucketed: all readings of an inverter lie in one file, sorted by time.
Spark knows this from the catalog and runs aggregations, windows and joins by
inverter right where it reads. The shuffle that brings an inverter's readings
together is thus paid once, when the table is written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fleetspark.session import path_bytes

BUCKET_KEY, ORDER = "inverter_id", "measured_on"
#: Message bytes that one bucket should hold. They are compressed; rows take several times as much where a task sorts them.
BUCKET_BYTES = 8 << 20


def bucket_count(spark: SparkSession, *paths: str) -> int:
    """Buckets for telemetry made from the given files: one for each 8 MB, and enough to use all cores."""
    return max(spark.sparkContext.defaultParallelism, -(-path_bytes(spark, *paths) // BUCKET_BYTES))


def _table_name(path: str) -> str:
    return f"telemetry_{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:16]}"


def save_by_inverter(t: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write telemetry as a table at ``path`` with the given number of buckets and return it, replacing an earlier one."""
    # Spark deals rows to partitions as it deals them to buckets, so every task writes one file.
    (t.repartition(buckets, BUCKET_KEY).write.mode("overwrite").format("parquet").bucketBy(buckets, BUCKET_KEY)
     .sortBy(BUCKET_KEY, ORDER).option("path", path).saveAsTable(_table_name(path)))
    return t.sparkSession.table(_table_name(path))


def open_by_inverter(spark: SparkSession, path: str, buckets: int) -> DataFrame:
    """The table that :func:`save_by_inverter` wrote, also in a session whose catalog does not know it yet."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({BUCKET_KEY}) "
                  f"SORTED BY ({BUCKET_KEY}, {ORDER}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
