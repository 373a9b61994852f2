"""Committed tables: saved DataFrames that are never seen half written.

A table at ``location`` is a set of data folders plus a ``_commits`` folder.
Saving writes the rows to a new folder ``data-<uuid>``, and only after that
write has fully succeeded publishes the next commit file listing the folders
that make up the table.  The commit file is written under another name and then
renamed, and a file that isn't a whole commit is passed over.  Readers follow the newest commit, so a run stopped
while saving leaves at most an unreferenced folder, which no later run takes
as complete.  Nothing is ever deleted or overwritten.

A commit either replaces the table (``commit``) or adds a folder to it
(``append``), which lets incremental jobs write only their new rows and fold
them in later (merge on read, with periodic compaction).  Files are handled through Hadoop's FileSystem API,
so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.schemas import SCHEMAS
from tabprep.sources.tables import table_path

_COMMITS = "_commits"


class CommittedTable:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _path(self, *parts: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path("/".join([self.location, *parts]))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, path

    def _versions(self) -> list[int]:
        fs, path = self._path(_COMMITS)
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.isdigit():
                out.append(int(name))
        return sorted(out)

    def _manifest(self) -> tuple[int, list[str]]:
        versions = self._versions()
        for version in reversed(versions):
            fs, path = self._path(_COMMITS, f"{version:020d}")
            stream = fs.open(path)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                return versions[-1], json.loads(text)["folders"]
            except ValueError:
                continue  # left by a writer that was stopped
        return (versions[-1] if versions else 0), []

    def folders(self) -> list[str]:
        """Data folders of the newest commit; empty when nothing is saved."""
        return [f"{self.location}/{name}" for name in self._manifest()[1]]

    def current(self) -> str | None:
        """First data folder of the newest commit, or None when nothing is saved."""
        folders = self.folders()
        return folders[0] if folders else None

    def read(self) -> DataFrame | None:
        folders = self.folders()
        return self.spark.read.parquet(*folders) if folders else None

    def _publish(self, version: int, names: list[str]) -> None:
        fs, path = self._path(_COMMITS, f"{version:020d}")
        _, written = self._path(_COMMITS, f"new-{uuid.uuid4().hex}")
        out = fs.create(written, False)
        try:
            out.write(bytearray(json.dumps({"folders": names}).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(path) or not fs.rename(written, path):
            raise RuntimeError(f"another writer published version {version} of {self.location}")

    def _write(self, df: DataFrame) -> str:
        name = f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.location}/{name}")
        return name

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, then publish it as the whole table."""
        name = self._write(df)
        version, _ = self._manifest()
        self._publish(version + 1, [name])
        return f"{self.location}/{name}"

    def append(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, then publish the table plus that folder."""
        name = self._write(df)
        version, names = self._manifest()
        self._publish(version + 1, [*names, name])
        return f"{self.location}/{name}"

    def num_folders(self) -> int:
        return len(self._manifest()[1])


def files_id(spark: SparkSession, base_dir: str, tables: Sequence[str]) -> str:
    """A short name for the present files of some source tables.

    It changes with any file's path, size or time of change.  Executors look at
    the files; only a sum of hashes reaches the driver.
    """
    seen = [
        spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        for name in tables
    ]
    files = reduce(DataFrame.union, seen).distinct()
    total = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return hashlib.sha256(f"{base_dir} {','.join(tables)} {total}".encode()).hexdigest()[:24]


def cached(spark: SparkSession, location: str, build) -> DataFrame:
    """The saved rows at ``location`` if any; otherwise build, save and return them.

    On a hit no source is read: ``build`` is not even called.  Nothing
    invalidates a saved copy.
    """
    table = CommittedTable(spark, location)
    saved = table.read()
    if saved is not None:
        return saved
    table.commit(build())
    return table.read()
