"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    A session that runs in one process and names none gets a new temporary
    folder.  On a cluster the setting is required, since executors do not see
    each other's disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        base = tempfile.mkdtemp(prefix="tabprep-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.  The files stay for the folder's owner to expire.
    """
    where = f"{work_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(where)
    return df.sparkSession.read.schema(df.schema).parquet(where)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, longer if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
