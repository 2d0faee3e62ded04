"""Relational sources read in parallel ranges, and bulk extraction of a database's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Full scan of a table or view.

    With a numeric `partition_column` the scan is split into `partitions` range queries
    between the bounds; rows outside the bounds are still read (the first and last ranges are
    open), so the result does not depend on the bounds or the number of partitions.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).first()
        lower_bound, upper_bound = bounds[0] or 0, bounds[1] or 0
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower_bound),
                           upperBound=int(upper_bound) + 1, numPartitions=partitions, properties=props)


CATALOG_QUERY = ("(SELECT TABLE_SCHEMA AS table_schema, TABLE_NAME AS table_name "
                 "FROM INFORMATION_SCHEMA.TABLES WHERE TABLE_TYPE IN ('BASE TABLE', 'TABLE')) t")


def extract_tables(spark: SparkSession, url: str, name_filter: str, raw_root: str,
                   properties: Mapping[str, str] | None = None, catalog_query: str = CATALOG_QUERY) -> DataFrame:
    """Copy every table whose name contains `name_filter` (case-insensitive; empty selects all)
    to `raw_root/<name with blanks as _>`, overwriting, and report rows, columns and status per
    table. A failing table is reported and does not stop the others."""
    props = dict(properties or {})
    catalog = spark.read.jdbc(url, catalog_query, properties=props)
    wanted = catalog.where(F.lower("table_name").contains(name_filter.lower())) if name_filter else catalog
    rows = []
    # One row per table: the catalog, not the data. By position, as databases differ in the case of names.
    for schema, name in wanted.orderBy("table_name").collect():
        qualified = f'"{schema}"."{name}"' if schema else f'"{name}"'
        try:
            df = spark.read.jdbc(url, qualified, properties=props)
            target = f"{raw_root}/{name.replace(' ', '_')}"
            df.write.mode("overwrite").parquet(target)
            n = spark.read.parquet(target).count()
            rows.append((name, n, len(df.columns), "ok"))
        except Exception as exc:
            rows.append((name, None, None, f"error: {exc}"))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, status string")
