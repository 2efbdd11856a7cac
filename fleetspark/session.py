"""Session helpers: building a session and locating shared storage.

Lineage is cut with ``DataFrame.checkpoint()`` or with tables written to the
shared folder named by ``spark.checkpoint.dir``; nothing is kept in
executor-local storage, so a lost executor only costs a recomputation.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.fleetspark.output.dir"


def build_session(master: str | None = None, app_name: str = "fleetspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Adaptive execution stays on so joins against small dimension tables turn
    into broadcasts only after their runtime size is known, and skewed shuffle
    partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating one only for local sessions.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), since
    a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetspark-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables written by whole jobs.

    ``spark.fleetspark.output.dir`` wins; otherwise a ``fleetspark-tables`` folder
    beside the configured checkpoint folder, so reruns find earlier stages.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        ensure_checkpoint_dir(spark)
        base = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    return base.rstrip("/") + "/fleetspark-tables"


def dataset_tag(data_dir: str) -> str:
    """Short stable tag naming the outputs one library version derives from one input folder.

    The version is part of the tag, so a resumable job never picks up stage
    tables that an older release wrote.
    """
    from fleetspark import __version__
    return hashlib.sha1(f"{__version__}|{data_dir.rstrip('/')}".encode()).hexdigest()[:12]


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder holding every stage table of one job over one input folder."""
    return f"{output_root(spark)}/{job}/{dataset_tag(data_dir)}"


def _content(spark: SparkSession, path: str) -> tuple:
    """Summary and status of a file or folder as its file system gives them."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p), fs.getFileStatus(p)


def path_bytes(spark: SparkSession, *paths: str) -> int:
    """Bytes that the given files or folders take."""
    return sum(_content(spark, path)[0].getLength() for path in paths)


def input_state(spark: SparkSession, *paths: str) -> str:
    """Short tag of the size and age of the given files or folders; it changes when messages are added."""
    seen = [(held.getLength(), held.getFileCount(), status.getModificationTime())
            for held, status in (_content(spark, path) for path in paths)]
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Deal groups that are costly but small in bytes over many tasks.

    Adaptive execution merges partitions by their bytes, which would put every
    group's model fit into one task. It leaves a stated number of partitions
    alone, and grouping by the same keys needs no further shuffle.
    """
    spark = df.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)
