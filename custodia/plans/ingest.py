"""Ingestion: land each CSV of a folder unmodified in the raw zone, find out which columns hold numbers,
and report per-column metadata."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.runlog import log_event
from custodia.sources.csv import land_raw, list_csv_files
from custodia.sources.tables import zone

METADATA_SCHEMA = ("table_name string, column_name string, row_count bigint, null_count bigint, mean double, "
                   "min double, max double, error string")
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def inspect_table(df: DataFrame, name: str) -> DataFrame:
    """One row per text column: rows, fields that are null or empty, and mean, min and max if all others are numbers.

    Numbers are plain integers or decimals; '12D', 'NaN' or '1e5' make a column text. All is computed in one aggregate.
    """
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(df.columns):
        value = F.nullif(F.col(f"`{c}`"), F.lit(""))
        x = F.when(value.rlike(_NUMBER), value).cast("double")
        aggs += [F.count(value).alias(f"filled{i}"), F.count(x).alias(f"numbers{i}"), F.struct(F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max")).alias(f"x{i}")]
    rows = []
    for i, c in enumerate(df.columns):
        x = F.when(F.col(f"filled{i}") == F.col(f"numbers{i}"), F.col(f"x{i}"))
        rows.append(F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled{i}")).alias("null_count"),
            *(x[m].alias(m) for m in ("mean", "min", "max")), F.lit(None).cast("string").alias("error")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def ingest_folder(spark: SparkSession, folder: str, raw_root: str | None = None, parallelism: int = 4) -> DataFrame:
    """Land and inspect every CSV of `folder`; a file that cannot be read gives an error row and
    does not stop the others. Logs one `ingestion` run event."""
    started = datetime.now(timezone.utc)
    raw_root = raw_root or zone(spark, "raw")
    files = list_csv_files(spark, folder)

    def one(item):
        name, path = item
        try:
            landed = land_raw(spark, path, name, raw_root)
            return name, [tuple(r) for r in inspect_table(landed.select(*(f"`{c}`" for c in landed.columns[:-1])), name).collect()], None
        except Exception as exc:
            return name, [(name, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")], exc

    # Files are independent: their Spark jobs run concurrently from a few driver threads.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(files)))) as pool:
        results = list(pool.map(one, files.items()))
    parts = [row for _, rows, _ in results for row in rows]
    errors = [name for name, _, exc in results if exc is not None]
    log_event(spark, zone(spark, "runlog"), "ingestion", "failed" if errors else "success",
              f"Ingested {len(files) - len(errors)} of {len(files)} files"
              + (f"; failed: {', '.join(errors)}" if errors else ""),
              (datetime.now(timezone.utc) - started).total_seconds())
    return spark.createDataFrame(parts, METADATA_SCHEMA)
