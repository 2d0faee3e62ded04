"""k-anonymous groups: people described by ranges that at least k of them share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.sources.tables import discard, stored

# Distinct combinations of values that one task cuts in memory. Larger groups are first cut by all tasks together.
_IN_TASK = 200_000


def median_cuts(values: np.ndarray, weights: np.ndarray, k: int) -> Iterator[np.ndarray]:
    """Split weighted points by values until no cut leaves at least k on both sides; gives each group's positions.

    Every cut goes as near as possible to the middle of the widest dimension that can be cut.
    """
    spread = np.maximum(np.ptp(values, axis=0), 1) if len(values) else np.ones(values.shape[1])
    waiting = [np.arange(len(values))] if len(values) else []
    while waiting:
        group = waiting.pop()
        for d in np.argsort(-np.ptp(values[group], axis=0) / spread, kind="stable"):
            order = group[np.argsort(values[group, d], kind="stable")]
            left = np.cumsum(weights[order])[:-1]
            fits = (np.diff(values[order, d]) > 0) & (left >= k) & (weights[order].sum() - left >= k)
            if fits.any():
                places = np.flatnonzero(fits)
                cut = places[np.abs(left[places] - weights[order].sum() / 2).argmin()] + 1
                waiting += [order[:cut], order[cut:]]
                break
        else:
            yield group


def _cut_large(points: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Halve groups of distinct points until each fits into a task; `part` tells the groups of a kind apart."""
    points = stored(points.withColumn("part", F.lit("")), "points")
    while True:
        large = points.groupBy("kind", "part").agg(F.count("*").alias("n"), *(F.percentile_approx(d, 0.5).alias(f"middle_{d}") for d in dimensions))
        large = large.where(F.col("n") > _IN_TASK)
        rows = points.join(large, ["kind", "part"])
        # Points that equal the middle may go to either side. The most even of these cuts is made.
        cuts = [(d, F.col(d) < F.col(f"middle_{d}")) for d in dimensions] + [(d, F.col(d) <= F.col(f"middle_{d}")) for d in dimensions]
        sizes = rows.groupBy("kind", "part", *(f"middle_{d}" for d in dimensions)).agg(
            F.array(*(F.least(F.count_if(c), F.count_if(~c)) for _, c in cuts)).alias("smaller"))
        sizes = stored(sizes.withColumn("cut", F.array_position("smaller", F.array_max("smaller")) - 1).drop("smaller"), "cuts")
        if sizes.isEmpty():
            return points
        left = F.array(*(F.coalesce(c, F.lit(False)) for _, c in cuts))[F.col("cut").cast("int")]
        moved = points.join(sizes, ["kind", "part"], "left")
        part = F.when(F.col("cut").isNull(), F.col("part")).otherwise(F.concat("part", F.when(left, "0").otherwise("1")))
        new = stored(moved.select("kind", *dimensions, "n", part.alias("part")), "points")
        discard(points, sizes)
        points = new


def anonymous_ranges(rows: DataFrame, kind: str, dimensions: Sequence[str], k: int) -> DataFrame:
    """For every distinct combination of values the ranges of its group: (kind, the dimensions, and `from_`/`to_` of each).

    A group lies within one `kind` and has at least k rows; no cut at a value of any dimension would leave k on both
    sides. Dimensions hold whole numbers; they should be null in all rows of a kind or in none. Rows of a kind with
    fewer than k rows are left out.
    """
    points = rows.groupBy(F.col(kind).alias("kind"), *dimensions).agg(F.count("*").alias("n"))

    def cut(table: pd.DataFrame) -> pd.DataFrame:
        used = [d for d in dimensions if table[d].notna().all()]
        values, weights = table[used].to_numpy(np.int64), table["n"].to_numpy(np.int64)
        out = table[["kind", *dimensions]].copy()
        ends = {d: (np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)) for d in used}
        for group in median_cuts(values, weights, k):
            for i, d in enumerate(used):
                ends[d][0][group], ends[d][1][group] = values[group, i].min(), values[group, i].max()
        for d in dimensions:
            out[f"from_{d}"], out[f"to_{d}"] = ends.get(d, (None, None))
        return out if weights.sum() >= k else out[:0]

    names = ", ".join(f"{d} long" for d in (*dimensions, *(f"{end}_{d}" for d in dimensions for end in ("from", "to"))))
    return _cut_large(points, dimensions).groupBy("kind", "part").applyInPandas(cut, f"kind string, {names}")
