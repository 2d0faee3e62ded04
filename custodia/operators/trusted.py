"""A trusted zone: rows with an unambiguous key and trusted parents; everything else is quarantined with its reason.

A row is trusted if no differing row of its table has its key, and each of its foreign keys is null or names a trusted
row of the parent table. Tables are judged parents first, so that distrust passes down to any depth.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.quality import TableRule
from custodia.sources.tables import discard, stored

CONFLICT, ORPHAN, CASCADE = "conflict", "orphan", "cascade"


def _c(name: str):
    return F.col(f"`{name}`")


def _known_keys(spark: SparkSession, target: str, name: str, key: str, schema) -> DataFrame:
    """Every key of a judged table once, with whether its row is trusted."""
    trusted = spark.read.schema(schema).parquet(f"{target}/trusted/{name}").select(_c(key).alias("_parent"), F.lit(True).alias("_trusted"))
    held = spark.read.parquet(f"{target}/quarantine/{name}").select(F.col(f"row.`{key}`").alias("_parent"), F.lit(False).alias("_trusted"))
    return trusted.unionByName(held.distinct()).where("_parent is not null")


def _judge(df: DataFrame, rule: TableRule, parents: Mapping[str, DataFrame]) -> DataFrame:
    """One row per key: (_key, _row, _reason, _columns), with a null reason for trusted rows.

    Rows are compared by the least and the greatest row of a key. That is exact, and a key with very many rows costs
    one row per task.
    """
    row = F.struct(*[_c(c) for c in df.columns])
    keys = df.groupBy(_c(rule.key[0]).alias("_key")).agg(F.min(row).alias("_row"), F.max(row).alias("_last"))
    judged = keys.select("_key", "_row", (~F.col("_row").eqNullSafe(F.col("_last"))).alias("_conflict"))
    links = sorted((fk for fk in rule.foreign_keys if fk.column in df.columns), key=lambda fk: df.columns.index(fk.column))
    for i, fk in enumerate(links):
        known = parents[fk.parent].select(F.col("_parent").alias(f"_p{i}"), F.col("_trusted").alias(f"_t{i}"))
        judged = judged.join(known, F.col(f"_row.`{fk.column}`") == F.col(f"_p{i}"), "left")
    named = [F.col(f"_row.`{fk.column}`").isNotNull() for fk in links]
    orphan = reduce(lambda a, b: a | b, (n & F.col(f"_t{i}").isNull() for i, n in enumerate(named)), F.lit(False))
    failing = F.array(*[F.when(n & ~F.coalesce(f"_t{i}", F.lit(False)), F.lit(fk.column)) for i, (n, fk) in enumerate(zip(named, links))])
    columns = F.array_compact(failing.cast("array<string>"))
    reason = F.when(F.col("_conflict"), CONFLICT).when(orphan, ORPHAN).when(F.size(columns) > 0, CASCADE)
    return judged.select("_key", "_row", reason.alias("_reason"), F.when(~F.col("_conflict"), columns).alias("_columns"))


def trusted_zone(tables: Mapping[str, DataFrame], rules: Mapping[str, TableRule], target: str) -> DataFrame:
    """Write `target/trusted/NAME` and `target/quarantine/NAME` for every table and report the quarantined keys.

    The trusted copy has each row once. The quarantine has every source row of a distrusted key in full, as (row,
    reason, columns). The report has one row per table and quarantined key: (table_name, key, reason, columns,
    row_count). A null key is a value like any other; a null foreign key names no parent. Every table needs a key of
    one column, and its parents must be among `tables`. A table that refers to itself, directly or through others, is
    an error.
    """
    spark = next(iter(tables.values())).sparkSession
    order = TopologicalSorter({name: {fk.parent for fk in rules[name].foreign_keys if fk.column in df.columns} for name, df in tables.items()})
    reports = {}
    for name in order.static_order():
        df, rule = tables[name], rules[name]
        parents = {fk.parent: _known_keys(spark, target, fk.parent, fk.parent_key, tables[fk.parent].schema)
                   for fk in rule.foreign_keys if fk.column in df.columns}
        judged = stored(_judge(df, rule, parents), f"judged_{name}")
        judged.where("_reason is null").select("_row.*").write.mode("overwrite").parquet(f"{target}/trusted/{name}")
        distrusted = judged.where("_reason is not null").select("_key", F.col("_reason").alias("reason"), F.col("_columns").alias("columns"))
        held = df.select(F.struct(*[_c(c) for c in df.columns]).alias("row")).join(distrusted, F.col(f"row.`{rule.key[0]}`").eqNullSafe(F.col("_key")))
        held.select("row", "reason", "columns").write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
        discard(judged)
        reports[name] = spark.read.parquet(f"{target}/quarantine/{name}").groupBy(
            F.lit(name).alias("table_name"), F.col(f"row.`{rule.key[0]}`").cast("long").alias("key"), "reason", "columns",
        ).agg(F.count(F.lit(1)).alias("row_count"))
    return reduce(DataFrame.unionByName, (reports[name] for name in tables))
