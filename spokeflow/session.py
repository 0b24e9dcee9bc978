"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. On a cluster this must
    be shared storage (HDFS, object store); the library never falls back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that write intermediate tables"
        )
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable sub-folder of the work folder, e.g. ``job_dir(spark, "ingest", key)``."""
    return "/".join([work_dir(spark), "spokeflow", *[p.strip("/") for p in parts if p]])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used sub-folder of the work folder."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, not estimated)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven small; otherwise
    leave it to a shuffle join, so the join still works when the side grows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder. The input
    is persisted while the checkpoint is written, so it is computed once, not twice."""
    work_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a data folder, to keep outputs of different inputs apart."""
    import hashlib

    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan by ``keys`` when it yields fewer partitions than the cluster
    has cores (a small table stored as one or two row groups reads as one task per
    group). A table large enough to matter already splits into many more partitions
    than cores and is returned unchanged, with no shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
