"""Table sets: named DataFrames read from one folder, and the shared work area."""

from __future__ import annotations

import uuid
import weakref
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKSPACE_CONF = "custodia.workspace"
# Rows of two or three numbers that may be broadcast: at most about 100 MB in each executor.
BROADCAST_ROWS = 2_000_000


def open_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_parquet_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Open `folder/NAME.parquet` for each name, lazily, keeping the given order."""
    folder = folder.rstrip("/")
    return {name: open_parquet(spark, f"{folder}/{name}.parquet") for name in names}


def workspace(spark: SparkSession) -> str:
    """Root folder for the zones this library writes (raw, secured, reports, staging, ...).

    `custodia.workspace` if set, else the cluster's `spark.checkpoint.dir`: storage that every
    executor and the driver can reach. Without either, a local session uses its warehouse folder;
    on a cluster that folder may be the driver's own disk, so an error is raised.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    root = root or spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {WORKSPACE_CONF} or spark.checkpoint.dir to a folder that all machines share")
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/custodia"
    return root.rstrip("/")


def zone(spark: SparkSession, name: str) -> str:
    """Path of one zone of the work area."""
    return f"{workspace(spark)}/{name}"


# Folders written by `stored` that still exist, by the tables read from them.
_STORED: dict[int, str] = {}


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` computed once, written to a new folder of the work area and read back.

    Cuts the lineage like a checkpoint, but evaluates the plan only once; the files outlive lost
    executors. They are deleted when the session's JVM ends, also after a failed job, or earlier
    by `discard`.
    """
    spark = df.sparkSession
    path = zone(spark, f"stored/{name}-{uuid.uuid4().hex}")
    files, hpath = _hadoop_path(spark, path)
    try:
        df.write.parquet(path)
    finally:
        files.deleteOnExit(hpath)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED[id(table)] = path
    weakref.finalize(table, _STORED.pop, id(table), None)
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` returned and that no later step reads; others are left alone."""
    for table in tables:
        path = _STORED.pop(id(table), None)
        if path is not None:
            files, hpath = _hadoop_path(table.sparkSession, path)
            files.delete(hpath, True)


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Narrow `rows`, marked for a broadcast if there are at most `limit`; beyond, they are joined by a shuffle.

    The rows should be stored, as they are counted here.
    """
    return F.broadcast(rows) if rows.count() <= limit else rows


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in the same run."""
    files, hpath = _hadoop_path(spark, path)
    files.delete(hpath, True)
