"""As-of joins: what was valid for a key at the time of an event.

A join on the key would pair every event with all versions of its key before it could choose one. Instead, events and
versions are put in one order of key and time, where the version in force is the last one before an event. The order
is dealt in ranges, so the rows of one frequent key may lie in several; each range then needs to know only the last
version before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.operators.ordering import in_ranges


def latest_before(events: DataFrame, versions: DataFrame, by: str, event_time: str, version_time: str, name: str = "version",
                  partitions: int | None = None) -> DataFrame:
    """Every event with `name`: the row of `versions` (as a struct) with its `by` and the latest time not after its own.

    Both tables have the column `by`. The struct is null if there is no such version, or if the event has no key or no
    time. Of versions with one key and time, the greatest row counts. Events are never dropped or repeated.
    """
    row, version = F.struct(*events.columns), F.struct(*versions.columns)
    known = versions.where(F.col(by).isNotNull() & F.col(version_time).isNotNull())
    known = known.groupBy(F.col(by).alias("_by"), F.col(version_time).alias("_at")).agg(F.max(version).alias("_version"))
    asked = events.select(F.col(by).alias("_by"), F.col(event_time).alias("_at"), row.alias("_event"))
    rows = known.withColumn("_kind", F.lit(0)).unionByName(asked.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    # A key may have many events at one moment; the hash lets the ranges split them too.
    rows = rows.withColumn("_spread", F.when(F.col("_kind") == 1, F.xxhash64("_event")))
    order = ["_by", "_at", "_kind", "_spread"]
    placed = in_ranges(rows, order, partitions)

    # One row per range: its first key, and the last version in it. The latter belongs to the range's last key with any.
    ends = placed.groupBy("_range").agg(F.min("_by").alias("first"), F.max(F.when(F.col("_kind") == 0, F.struct("_by", "_at", "_version"))).alias("last"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_range", "first", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    carried = carried.where(F.col("before._by") == F.col("first")).select("_range", F.col("first").alias("_of"), F.col("before._version").alias("_carried"))

    so_far = Window.partitionBy("_range", "_by").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = placed.withColumn("_found", F.last("_version", ignorenulls=True).over(so_far)).where("_kind = 1")
    found = found.join(F.broadcast(carried), "_range", "left")
    before = F.coalesce("_found", F.when(F.col("_of") == F.col("_by"), F.col("_carried")))
    return found.select("_event.*", F.when(F.col("_at").isNotNull(), before).alias(name))
