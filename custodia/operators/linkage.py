"""Record linkage: rows that describe one person, though details are misspelt or missing.

Each two records that agree in both attributes of some block are compared. How much an agreement tells is learned, not
set: chance agreements follow from how often values occur, and expectation-maximisation over the counted comparison
patterns gives the rest (Fellegi and Sunter). Only these patterns, a few hundred at most, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.sources.tables import stored

DIFFERENT, CLOSE, EQUAL = 0, 1, 2


@dataclass(frozen=True)
class Attribute:
    """A column to compare; `close` tells whether two unequal values may be one that was misspelt."""

    name: str
    close: Callable[[Column, Column], Column] = lambda a, b: F.lit(False)

    def level(self, a: Column, b: Column) -> Column:
        """EQUAL, CLOSE or DIFFERENT; null if a value is missing."""
        a, b = a[self.name], b[self.name]
        return F.when(a.isNull() | b.isNull(), None).when(a == b, EQUAL).when(self.close(a, b), CLOSE).otherwise(DIFFERENT)


def _levels(attributes: Sequence[Attribute]) -> list[Column]:
    return [x.level(F.col("a"), F.col("b")).alias(x.name) for x in attributes]


def candidate_pairs(records: DataFrame, key: str, blocks: Sequence[tuple[str, str]]) -> DataFrame:
    """Pairs (a, b) of records with equal values in both columns of a block, each once; a has the greater key."""
    row = F.struct(*records.columns)
    entry = lambda i, x, y: F.struct(F.lit(i).alias("block"), F.col(x).alias("x"), F.col(y).alias("y"))
    members = records.select(row.alias("row"), F.inline(F.array(*(entry(i, *b) for i, b in enumerate(blocks))))).dropna(subset=["x", "y"])
    pairs = members.withColumnRenamed("row", "a").join(members.withColumnRenamed("row", "b"), ["block", "x", "y"]).where(F.col(f"a.{key}") > F.col(f"b.{key}"))
    agree = [F.coalesce((F.col(f"a.{x}") == F.col(f"b.{x}")) & (F.col(f"a.{y}") == F.col(f"b.{y}")), F.lit(False)) for x, y in blocks]
    # A pair that agrees in several blocks counts in the first of them.
    first = reduce(lambda rest, i: F.when(agree[i], i).otherwise(rest), reversed(range(len(blocks))), F.lit(len(blocks)))
    return pairs.where(F.col("block") == first).select("a", "b")


def chance_levels(records: DataFrame, key: str, attributes: Sequence[Attribute]) -> np.ndarray:
    """How often two records of different people are different, close and equal in each attribute.

    Equality follows from the counts of all values. Closeness is counted over as many random pairs as there are records.
    """
    names = [x.name for x in attributes]
    values = records.select(F.inline(F.array(*(F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names)))).dropna()
    counts = values.groupBy("name", "value").agg(F.count("*").cast("double").alias("n"))
    sums = {r.name: (r.n, r.squares) for r in counts.groupBy("name").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")).collect()}
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    mixed = Window.partitionBy(F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts))).orderBy(F.xxhash64(key))
    row = F.struct(*records.columns)
    pairs = records.select(row.alias("a"), F.lead(row).over(mixed).alias("b")).where("b is not null")
    levels = pairs.select(*_levels(attributes))
    near = levels.agg(*(F.count_if(F.col(n) == CLOSE).alias(f"close_{n}") for n in names), *(F.count(n).alias(n) for n in names)).first()
    out = np.zeros((len(names), 3))
    for i, n in enumerate(names):
        total, squares = sums.get(n, (0.0, 0.0))
        out[i, EQUAL] = max(squares - total, 1.0) / max(total * (total - 1), 2.0)
        out[i, CLOSE] = (near[f"close_{n}"] + 0.5) / (near[n] + 1)
    out[:, DIFFERENT] = np.maximum(1 - out[:, CLOSE] - out[:, EQUAL], 1e-6)
    return out


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float, rounds: int = 200) -> np.ndarray:
    """For every comparison pattern (a level per attribute, -1 if unknown) the probability that it is one person.

    Expectation-maximisation learns how records of one person agree and how many such pairs there are among
    `all_pairs`. Pairs that were never compared count as different people.
    """
    known = patterns >= 0
    pick = lambda table: np.where(known, np.log(np.take_along_axis(table.T, np.maximum(patterns, 0), 0)), 0.0).sum(axis=1)
    same = np.tile([0.05, 0.1, 0.85], (patterns.shape[1], 1))
    share = min(max(counts.sum() / 2, 1) / all_pairs, 0.5)
    by_chance, found = pick(chance), np.zeros(len(patterns))
    for _ in range(rounds):
        before = found
        odds = np.log(share) + pick(same) - np.log1p(-share) - by_chance
        found = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
        weight = found * counts
        share = min(max(weight.sum(), 1e-3) / all_pairs, 0.5)
        for level in (DIFFERENT, CLOSE, EQUAL):
            same[:, level] = (weight[:, None] * (patterns == level)).sum(axis=0) + 0.5
        same /= same.sum(axis=1, keepdims=True)
        if np.abs(found - before).max(initial=0) < 1e-9:
            break
    return found


def link_records(records: DataFrame, key: str, attributes: Sequence[Attribute], blocks: Sequence[tuple[str, str]], above: float = 0.5) -> DataFrame:
    """Pairs of records of one person: (a, b, probability) by their keys, a > b, with a probability over `above`.

    `records` has one row per key. Missing values say nothing for or against. Records that agree in both columns of no
    block are not found. Every pair is a row, so a person with many records gives a row for each two of them.
    """
    spark, names = records.sparkSession, [x.name for x in attributes]
    n = records.count()
    compared = stored(candidate_pairs(records, key, blocks).select(F.col(f"a.{key}").alias("a"), F.col(f"b.{key}").alias("b"), F.struct(*_levels(attributes)).alias("levels")), "compared")
    rows = compared.groupBy("levels").count().collect()
    patterns = np.array([[-1 if r.levels[x] is None else r.levels[x] for x in names] for r in rows], int).reshape(-1, len(names))
    chance = chance_levels(records, key, attributes)
    probability = match_probabilities(patterns, np.array([r["count"] for r in rows], float), chance, max(n * (n - 1) / 2, 1.0))
    likely = [(*(None if v < 0 else int(v) for v in pattern), float(p)) for pattern, p in zip(patterns, probability) if p > above]
    scores = spark.createDataFrame(likely, ", ".join(f"`{x}` int" for x in names) + ", probability double")
    same = reduce(lambda x, y: x & y, (F.col(f"levels.{x}").eqNullSafe(scores[x]) for x in names))
    return compared.join(F.broadcast(scores), same).select("a", "b", "probability")
