"""Where jobs write their tables.

Jobs write intermediate and final tables under a shared folder so that a lost
executor never forces a recomputation from the raw lines and later jobs start
from a short lineage. The folder is the cluster's ``spark.checkpoint.dir``
unless the caller names another one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark import __version__


#: Prefix of the empty file in a run's folder that tells what the run was made from; readers skip it.
_SOURCE_MARK = "_source-"


def work_root(spark: SparkSession, root: str | None = None) -> str:
    """Return the shared folder for tables, read from the session."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "no shared folder for tables: set spark.checkpoint.dir or pass output_dir"
        )
    return configured.rstrip("/")


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of the named table under the shared folder; each run adds one ``run=`` folder."""
    return f"{work_root(spark, root)}/clvspark/{name}"


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new run folder of the named table.

    Runs never overwrite each other, so a DataFrame read from an earlier run
    stays valid while a later run writes. Run names sort by time.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{table_root(spark, name, root)}/run={stamp}-{uuid.uuid4().hex[:8]}"


def _store(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    store, place = _store(spark, path)
    return store.exists(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    store, place = _store(spark, path)
    return [s.getPath().getName() for s in store.listStatus(place)] if store.exists(place) else []


def read_latest(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The most recent finished run of the named table, even if it has no rows."""
    folder = table_root(spark, name, root)
    runs = [run for run in subfolders(spark, folder) if run.startswith("run=") and exists(spark, f"{folder}/{run}/_SUCCESS")]
    if not runs:
        raise FileNotFoundError(f"no finished run of {name} in {folder}")
    return spark.read.parquet(f"{folder}/{max(runs)}")


def source_id(table: DataFrame, *settings) -> str:
    """A name for what a result is made from: the stored files of ``table``, the settings and this library's version.

    Files count by path, size and time of change; their rows aren't read.
    """
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(file_path, file_size, file_modification_time))")).first()
    return hashlib.sha256(repr((tuple(state), settings, __version__)).encode()).hexdigest()[:32]


def read_built_from(spark: SparkSession, name: str, source: str, root: str | None = None) -> DataFrame | None:
    """The newest run of the named table that was made from ``source``, if there is one."""
    store, runs = _store(spark, f"{table_root(spark, name, root)}/run=*/{_SOURCE_MARK}{source}")
    found = sorted(s.getPath().getParent().toString() for s in store.globStatus(runs) or [])
    return spark.read.parquet(found[-1]) if found else None


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, source: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table read back.

    Reading the written files back cuts the lineage: later stages and any
    retried task start from these files instead of the upstream plan. With
    ``source``, ``read_built_from`` finds the table again.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if source:
        store, mark = _store(df.sparkSession, f"{path}/{_SOURCE_MARK}{source}")
        store.create(mark).close()
    return df.sparkSession.read.parquet(path)


class Scratch:
    """Tables that only later steps of the same run read.

    The shuffle files of a table go as soon as it is written, and the table
    itself when it is dropped, so a job of many steps takes little more disk
    than its largest step.
    """

    #: Removes the shuffle files of a query when it ends; without it they stay until the driver collects garbage.
    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a new run of the named table and return it read back."""
        path = table_path(self._spark, name)
        before = self._spark.conf.get(self._CLEANUP)
        self._spark.conf.set(self._CLEANUP, "true")
        try:
            table = write_table(df, path)
        finally:
            self._spark.conf.set(self._CLEANUP, before)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object has written; nothing may read them afterwards."""
        for table, path in self._written:
            if any(table is t for t in tables):
                store, place = _store(self._spark, path)
                store.delete(place, True)
        self._written = [(t, path) for t, path in self._written if not any(t is u for u in tables)]


def write_rows(spark: SparkSession, rows: list[dict], schema: str, path: str) -> DataFrame:
    """Write a handful of driver-side values (fitted parameters, edges) as a table."""
    df = spark.createDataFrame(rows, schema)
    return write_table(df.coalesce(1), path)
