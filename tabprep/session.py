"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tabprep") -> SparkSession:
    """A session configured the way the jobs expect to run.

    ``master`` and ``shuffle_partitions`` are left to the cluster's own
    settings unless given.  On a large cluster the shuffle partition count
    should be sized so one partition holds about 128 MB of the biggest
    shuffle; adaptive execution then coalesces the small ones, so a generous
    count costs little.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    runtime and splits skewed join partitions; the time zone is pinned so
    dates never shift; Arrow carries the few pandas UDF batches.  Streaming
    state (the sale ids every de-duplicating stream remembers) lives in
    RocksDB, on local disk with checkpointed changelogs, rather than in the
    executors' heap, since it grows with the number of distinct sales.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .getOrCreate()
    )


def shared_dir_if_named(spark: SparkSession) -> str | None:
    """The shared folder, or None if the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return base.rstrip("/") if base else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or streaming progress put them
    here, never in a machine-local temporary folder.
    """
    base = shared_dir_if_named(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    return base


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a job that scans it several times.

    When the session names a shared folder (``spark.checkpoint.dir``), the
    rows are written there as Parquet and read back: the lineage is cut, so a
    lost executor costs a re-read rather than a recomputation of every join
    upstream, and later passes read only the columns they use.  Without a
    shared folder the rows are cached in memory, spilling to disk.
    """
    spark = df.sparkSession
    if not shared_dir_if_named(spark):
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    location = fresh_location(spark, "materialized")
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
