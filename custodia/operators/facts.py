"""Fact loads that can run every hour: rows whose lookups fail wait in a queue and are tried again.

A fact table lives in one folder: `facts` holds the loaded rows, `waiting` snapshots of the queue. Facts are written
before the queue, and rows that are already facts are never tried again, so a load that stopped anywhere is mended by
running it once more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.warehouse import lookup_key
from custodia.sources.sinks import latest_snapshot, path_exists, write_snapshot
from custodia.sources.tables import discard, stored


@dataclass(frozen=True)
class Lookup:
    """Where a fact gets a key from: the dimension, the columns that must agree, and the key's name."""

    dimension: DataFrame
    on: Mapping[str, str]
    key: str

    @property
    def reason(self) -> str:
        return f"no {self.key} for {', '.join(self.on)}"


def waiting_rows(spark: SparkSession, folder: str) -> DataFrame | None:
    """The queue: rejected rows as they arrived, with `first_tried` and `reject_reason`. None before the first load."""
    newest = latest_snapshot(spark, f"{folder}/waiting")
    return None if newest is None else spark.read.parquet(newest)


def _one_row_per_key(arrived: DataFrame, queue: DataFrame | None, key: str, load_ts: datetime) -> DataFrame:
    """Arrived and waiting rows together; an arrival replaces the waiting row with its key."""
    columns = arrived.columns
    row = F.struct(*columns)
    rows = arrived.select(row.alias("new"), F.lit(None).cast(arrived.select(row.alias("r")).schema["r"].dataType).alias("old"),
                          F.lit(load_ts).cast("timestamp").alias("first_tried"))
    if queue is not None:
        rows = rows.unionByName(queue.select(F.lit(None).cast(rows.schema["new"].dataType).alias("new"), row.alias("old"), "first_tried"))
    value = F.coalesce("new", "old")
    # Rows without a key cannot become facts. Each stays a row of its own.
    unnamed = F.when(value[key].isNull(), F.to_json(value))
    groups = rows.groupBy(value[key].alias("_key"), unnamed.alias("_unnamed")).agg(
        F.min("new").alias("low"), F.max("new").alias("high"), F.max("old").alias("old"), F.min("first_tried").alias("first_tried"))
    clash = F.raise_error(F.concat(F.lit(f"different rows share {key} "), F.col("_key").cast("string")))
    same = F.when(F.col("low").eqNullSafe(F.col("high")), True).otherwise(clash.cast("boolean"))
    return groups.where(same).select(F.coalesce("low", "old").alias("row"), "first_tried").select("row.*", "first_tried")


def load_facts(arrived: DataFrame, folder: str, key: str, lookups: Sequence[Lookup], fact: Mapping[str, Column],
               load_ts: datetime) -> DataFrame:
    """Add new facts from `arrived` and from the queue of earlier rejections; returns the whole fact table.

    `arrived` may hold only new rows or all rows of the source: those whose `key` is already a fact are skipped and keep
    their values. Every row gets the keys of all `lookups` at once. If one fails, the row waits with the first failed
    lookup as its `reject_reason`; later loads try it again, whether or not it arrives again. `fact` gives the
    columns of a fact from the row and its keys; `load_date` is added. Equal rows count once; different rows with one
    key stop the load before anything is written.
    """
    spark, target = arrived.sparkSession, f"{folder}/facts"
    rows = _one_row_per_key(arrived, waiting_rows(spark, folder), key, load_ts)
    if path_exists(spark, f"{target}/_SUCCESS"):
        rows = rows.join(spark.read.parquet(target).select(key), key, "left_anti")
    for lookup in lookups:
        rows, _ = lookup_key(rows, lookup.dimension, lookup.on, lookup.key, on_missing="null")
    reasons = [F.when(F.col(key).isNull(), f"no {key}"), *(F.when(F.col(x.key).isNull(), x.reason) for x in lookups)]
    tried = stored(rows.withColumn("reject_reason", F.coalesce(*reasons)), "tried")
    good = tried.where("reject_reason is null")
    good.select(*(c.alias(n) for n, c in fact.items()), F.lit(load_ts).cast("timestamp").alias("load_date")).write.mode("append").parquet(target)
    rest = tried.where("reject_reason is not null").select(*arrived.columns, "first_tried", "reject_reason")
    write_snapshot(rest, f"{folder}/waiting", int(load_ts.timestamp() * 1000))
    discard(tried)
    return spark.read.parquet(target)
