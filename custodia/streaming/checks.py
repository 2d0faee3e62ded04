"""Quality checks over everything a stream has delivered so far, cheap to read however long it runs.

Checks need counts only: cells, nulls, and rows per value of the key and of every foreign key. Each micro-batch adds
its own counts to one of a few `recent` slots, and a compaction merges them into one of two `base` tables in turn. A
base carries the number of the last batch in it and is valid once Spark has marked it complete; that mark is the
only thing that switches readers over. Slots and bases are written again and again, so what is stored grows with
the distinct values, not with the number of batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.numbers import ratio, ratio_half_up
from custodia.operators.quality import CHECK_COLUMNS, FAIL, PASS, Thresholds, null_cells
from custodia.sources.sinks import path_exists

_COUNTS = "batch_id long, kind string, value string, n long"
# Batches that are kept apart before they are merged.
SLOTS = 16


def batch_counts(batch: DataFrame, key: str, foreign_keys: Mapping[str, object]) -> DataFrame:
    """The counts that one batch adds: (kind, value, n), gathered in one pass over its rows."""
    entry = lambda kind, value, n: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), n.cast("long").alias("n"))
    entries = [entry("cells", F.lit(None), F.lit(len(batch.columns))), entry("nulls", F.lit(None), null_cells(batch)),
               entry("key", F.col(key), F.lit(1)), *(entry(f"fk_{c}", F.col(c), F.lit(1)) for c in foreign_keys)]
    return batch.select(F.inline(F.array(*entries))).groupBy("kind", "value").agg(F.sum("n").alias("n"))


def _complete(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    return [f"{folder}/{name}" for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def _base(spark: SparkSession, folder: str) -> tuple[str | None, int]:
    """The newest complete base and the last batch in it; -1 before the first compaction."""
    found = [(spark.read.schema(_COUNTS).parquet(path).select("batch_id").first(), path) for path in _complete(spark, folder, ["base/0", "base/1"])]
    newest = max(((row.batch_id, path) for row, path in found if row), default=None)
    return (newest[1], newest[0]) if newest else (None, -1)


def received_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All counts of the stream so far, as (batch_id, kind, value, n) with several rows per value."""
    base, through = _base(spark, folder)
    recent = _complete(spark, folder, [f"recent/{i}" for i in range(SLOTS)])
    # A slot may still hold a batch that is in the base already.
    counts = spark.read.schema(_COUNTS).parquet(*recent).where(F.col("batch_id") > through) if recent else spark.createDataFrame([], _COUNTS)
    return counts if base is None else spark.read.schema(_COUNTS).parquet(base).unionByName(counts)


def compact(spark: SparkSession, folder: str) -> None:
    """Merge the recent batches into a new base.

    It may run at any time between batches, and stop at any time: until the new base is complete, the old one and the
    slots are read. A reader that began before the last compaction but one may have to start again.
    """
    base, through = _base(spark, folder)
    counts = received_counts(spark, folder)
    last = counts.agg(F.max("batch_id")).first()[0]
    if last is None or last == through:
        return
    merged = counts.groupBy("kind", "value").agg(F.sum("n").alias("n")).select(F.lit(last).cast("long").alias("batch_id"), "kind", "value", "n")
    # Sorted, so that a check reads only its own kind.
    merged.sortWithinPartitions("kind").write.mode("overwrite").parquet(f"{folder}/base/{0 if base is None or base.endswith('1') else 1}")


def check_stream(stream: DataFrame, folder: str, key: str, foreign_keys: Mapping[str, object], checkpoint: str):
    """Keep the counts for a table's checks up to date in `folder` while its rows arrive.

    A batch that runs again after a failure takes its own slot again, or is known to be in the base, so no row counts
    twice. Before a slot would lose a batch that isn't in the base yet, the batches are compacted.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id - SLOTS > _base(spark, folder)[1]:
            compact(spark, folder)
        counts = batch_counts(batch, key, foreign_keys).select(F.lit(batch_id).cast("long").alias("batch_id"), "kind", "value", "n")
        counts.write.mode("overwrite").parquet(f"{folder}/recent/{batch_id % SLOTS}")

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def received_keys(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The distinct keys received so far, in a column called `name`."""
    keys = received_counts(spark, folder).where("kind = 'key' and value is not null")
    return keys.select(F.col("value").alias(name)).distinct()


def _check(counts: DataFrame, table: str, metric: str, limit: float) -> DataFrame:
    errors, total = F.coalesce("errors", F.lit(0)), F.coalesce("total", F.lit(0))
    return counts.select(
        F.lit(table).alias("table"), F.lit(metric).alias("metric"), errors.cast("long").alias("error_count"),
        total.cast("long").alias("total"), ratio_half_up(errors, total, 4).alias("error_rate"),
        F.when(ratio(errors, total) > F.lit(limit), FAIL).otherwise(PASS).alias("status"))


def streamed_checks(spark: SparkSession, folder: str, table: str, foreign_keys: Mapping[str, tuple[str, DataFrame]],
                    thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Completeness, uniqueness and foreign-key checks of everything received for a table.

    `foreign_keys` maps a column to its parent's key column and table; for a parent that is streamed itself, give
    `received_keys`.
    """
    counts = received_counts(spark, folder)
    per_value = lambda kind: counts.where(F.col("kind") == kind).groupBy("value").agg(F.sum("n").alias("n"))
    sum_of = lambda condition: F.sum(F.when(condition, F.col("n")))
    cells = counts.where("kind in ('cells', 'nulls')").agg(sum_of(F.col("kind") == "nulls").alias("errors"), sum_of(F.col("kind") == "cells").alias("total"))
    keys = per_value("key").agg(F.count_if(F.col("n") > 1).alias("errors"), F.sum("n").alias("total"))
    checks = _check(cells, table, "completeness", thresholds.max_null_rate).unionByName(_check(keys, table, "uniqueness", thresholds.uniqueness))
    for column, (parent_key, parent) in foreign_keys.items():
        known = parent.select(F.col(parent_key).cast("string").alias("value")).where("value is not null").distinct().withColumn("known", F.lit(True))
        found = per_value(f"fk_{column}").join(known, "value", "left")
        orphans = found.agg(sum_of(F.col("known").isNull()).alias("errors"), F.sum("n").alias("total"))
        checks = checks.unionByName(_check(orphans, table, f"fk_{column}", thresholds.foreign_key))
    return checks.select(*CHECK_COLUMNS)
