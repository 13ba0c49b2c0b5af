"""Session-level settings the jobs rely on: checkpoint and warehouse folders."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder reliable checkpoints go to.

    Jobs cut long lineages with reliable ``checkpoint()`` so a lost executor never
    forces recomputation of sampled range boundaries. The folder is the one the
    session names in ``spark.checkpoint.dir``; when that is unset, a
    ``_checkpoints`` folder under the session's warehouse
    (``spark.sql.warehouse.dir``, shared storage on a cluster) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for published tables: the session's ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return root.rstrip("/")


def dataset_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder, under the warehouse, that holds one job's outputs for one input folder."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    return f"{warehouse_root(spark)}/reelhouse/{base}-{digest}/{job}"


_ADAPTIVE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def persist_adaptive(df):
    """Persist ``df`` keeping adaptive execution inside the cached plan.

    By default Spark plans a cached query with adaptive execution off, so its
    shuffles run with the full ``spark.sql.shuffle.partitions``. The cached plan
    is fixed when the cache entry is created, so the setting that allows
    adaptive partitioning is switched on only for that moment and restored.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    previous = spark.conf.get(_ADAPTIVE_CACHE, None)
    spark.conf.set(_ADAPTIVE_CACHE, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        if previous is None:
            spark.conf.unset(_ADAPTIVE_CACHE)
        else:
            spark.conf.set(_ADAPTIVE_CACHE, previous)


def materialise(df):
    """Cut ``df``'s lineage with a reliable checkpoint, computing it only once.

    An eager checkpoint of an unpersisted frame evaluates it twice (once to
    count, once to write the files); persisting first makes the write read the
    cached blocks. The cache is dropped once the checkpoint files exist.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = persist_adaptive(df)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


# Stored tables are mostly text, which Zstandard packs tighter than Parquet's default does.
COMPRESSION = "zstd"


def stored(df, path=None):
    """Write a derived table to ``path``, by default under the checkpoint folder, and read it back.

    Spark then plans with the table's real size: a small one is broadcast to a large table, which
    needn't be shuffled for the join, and one that turned out large is not.
    """
    path = path or f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df):
    """Give a thin input one partition per task slot before heavy per-row work.

    A small file (one Parquet row group) is read by a single task; when an input
    has fewer partitions than the cluster has task slots it is redistributed
    round-robin. Inputs with enough partitions are returned unchanged, so large
    tables are never shuffled for this.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df._jdf.rdd().getNumPartitions() < slots:
        return df.repartition(slots)
    return df
