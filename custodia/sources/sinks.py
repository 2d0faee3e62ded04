"""Load modes of warehouse targets stored as Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from custodia.sources.tables import stored


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system (listed through Hadoop, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def truncate_load(df: DataFrame, path: str) -> DataFrame:
    """Replace the target's content with exactly the source rows; returns the target read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_load(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Append the source rows whose business key the target does not hold yet.

    Rows already present keep their values, so re-running a load adds nothing, also after a first
    load that was stopped before it wrote a row. Equal rows of the batch are added once; different
    rows with the same key are an error. Returns the target read back.
    """
    spark = df.sparkSession
    batch = stored(df.distinct(), "batch")
    repeated = batch.groupBy(*keys).count().where("count > 1").drop("count").first()
    if repeated is not None:
        raise ValueError(f"different rows share the business key {repeated.asDict()}")
    if path_exists(spark, path):
        batch = batch.join(spark.read.schema(df.schema).parquet(path).select(*keys), [*keys], "left_anti")
    batch.select(*df.columns).write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_snapshot(df: DataFrame, root: str, version: int) -> str:
    """Write a new snapshot folder `root/v=<version>` and return its path.

    A table that is rewritten from itself (a dimension after an SCD load) cannot overwrite
    the folder its plan reads; each load writes a new snapshot and later reads take the
    newest one. The version is raised above the newest existing snapshot when needed, so a
    snapshot is never overwritten.
    """
    newest = latest_snapshot(df.sparkSession, root)
    if newest is not None:
        version = max(version, int(newest.rsplit("v=", 1)[1]) + 1)
    path = f"{root}/v={version:015d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest snapshot under `root`, or None."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(int(st.getPath().getName()[2:]) for st in fs.listStatus(hpath)
                      if st.isDirectory() and st.getPath().getName().startswith("v=")
                      and st.getPath().getName()[2:].isdigit()
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    return f"{root}/v={versions[-1]:015d}" if versions else None
