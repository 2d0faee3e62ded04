"""Times at which intervals of one key overlap, found without comparing intervals with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.operators.ordering import cumulative_counts
from custodia.sources.tables import stored


def overlaps(intervals: DataFrame, by: str, start: str, end: str, partitions: int | None = None) -> DataFrame:
    """The longest unbroken times during which at least two intervals of a key hold: (by, from_time, to_time, held, peak).

    An interval holds from `start` up to, but not including, `end`; a null end never comes. Intervals without key or
    start, and those that end at or before their start, are left out. `to_time` is null if the overlap has no end.
    `held` counts the intervals that hold at some instant of it, `peak` the most at any one instant. Equal
    intervals are separate ones.

    A sweep over the moments at which intervals start or end gives the number that hold after each. Running sums are
    built from ranges of moments, so a key with most of the rows is spread over many tasks.
    """
    rows = intervals.select(F.col(by).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"))
    rows = rows.where("key is not null and start is not null and (end is null or end > start)")
    moment = lambda at, change: F.struct(at.alias("at"), F.lit(change).alias("change"))
    moments = rows.select("key", F.inline(F.array(moment(F.col("start"), 1), moment(F.col("end"), -1)))).where("at is not null")
    moments = moments.groupBy("key", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") == 1).alias("starts"))
    swept = cumulative_counts(moments, ["key"], "at", "change", partitions).where("before >= 2 or through >= 2")
    swept = swept.select("key", "at", "starts", F.col("through").alias("holding"), (F.col("before") < 2).cast("int").alias("opens"))
    # Moments of one overlap share the number of openings so far.
    runs = cumulative_counts(stored(swept, "overlaps"), ["key"], "at", "opens", partitions)
    held = F.when(F.col("opens") == 1, F.col("holding")).when(F.col("holding") >= 2, F.col("starts")).otherwise(0)
    found = runs.groupBy("key", "through").agg(
        F.min("at").alias("from_time"), F.max(F.when(F.col("holding") < 2, F.col("at"))).alias("to_time"),
        F.sum(held).alias("held"), F.max("holding").alias("peak"))
    return found.select(F.col("key").alias(by), "from_time", "to_time", "held", "peak")
