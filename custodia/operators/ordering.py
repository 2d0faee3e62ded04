"""Global row numbering and exact ranks without gathering data in one task.

A total order over a large table is normally numbered with a window that has no partition,
which sends every row to a single task. Here rows are dealt by ranges of all order columns, so
that many rows with the same first value are split too. They are written once together with
the number of their range; each range is numbered on its own and a small table of range sizes
supplies the offsets. As the ranges are stored, a task that runs again gives the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.sources.tables import stored


def in_ranges(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    """The rows with `_range`, a number that rises with `order`; evaluated once."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranges")


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` = start + 1, 2, ... in ascending `order`, which must be a total order
    (no two rows equal on all order columns)."""
    placed = in_ranges(df, order, partitions)
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    out = placed.withColumn("_row", local).join(F.broadcast(offsets), "_range")
    return out.withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_row")).cast("long")).drop(
        "_range", "_row", "_offset")


def cumulative_counts(
    counts: DataFrame,
    group: Sequence[str],
    value: str,
    weight: str = "n",
    partitions: int | None = None,
) -> DataFrame:
    """For weighted values (one row per distinct value per group), add `before` and `through`.

    `before` is the total weight of smaller values in the same group and `through` adds the
    row's own weight, so the value occupies ranks before+1 .. through. The rows are dealt by
    ranges of (group, value), so no task holds a whole large group.
    """
    group = list(group)
    placed = in_ranges(counts, [*group, value], partitions)
    local = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Ranges follow each other, so there are at most as many rows as groups and ranges together.
    offsets = placed.groupBy(*group, "_range").agg(F.sum(weight).alias("_w")).select(
        *group, "_range", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"))
    out = placed.withColumn("_run", F.sum(weight).over(local)).join(offsets, [*group, "_range"])
    return out.select(
        *counts.columns,
        (F.col("_offset") + F.col("_run") - F.col(weight)).alias("before"),
        (F.col("_offset") + F.col("_run")).alias("through"),
    )


def weighted_quantiles(
    counts: DataFrame,
    group: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    weight: str = "n",
) -> DataFrame:
    """Exact quantiles with linear interpolation from value counts.

    For each group with total weight n, quantile p is the value at position
    1 + (n - 1) p of the sorted values, interpolating between neighbours. Returns one
    row per (group, p) with columns `p` and `q`.
    """
    group = list(group)
    cum = cumulative_counts(counts, group, value, weight)
    totals = counts.groupBy(*group).agg(F.sum(weight).alias("_total"))
    # Target positions: groups x probabilities x 2 rows, small enough to broadcast.
    targets = totals.select(*group, "_total", F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("p"))
    targets = targets.select(
        *group, "p", (F.lit(1.0) + (F.col("_total") - 1) * F.col("p")).alias("_pos")
    ).select(
        *group, "p", "_pos",
        F.inline(F.array(
            F.struct(F.lit("lo").alias("_side"), F.floor("_pos").cast("long").alias("_rank")),
            F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").cast("long").alias("_rank")),
        )),
    )
    # Rename the group columns of the target side: both sides derive from `counts`.
    targets = targets.select(*[F.col(g).alias(f"_t{i}") for i, g in enumerate(group)], "p", "_pos", "_side", "_rank")
    cond = [F.col(g) == F.col(f"_t{i}") for i, g in enumerate(group)] + [
        F.col("before") < F.col("_rank"), F.col("_rank") <= F.col("through")
    ]
    hits = cum.join(F.broadcast(targets), cond).select(
        *[F.col(f"_t{i}").alias(g) for i, g in enumerate(group)], "p", "_pos", "_side",
        F.col(value).cast("double").alias("_v"),
    )
    pivot = hits.groupBy(*group, "p", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    return pivot.select(*group, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("q"))
