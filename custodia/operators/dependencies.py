"""Which columns could be foreign keys: inclusion dependencies between tables, found from their values alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.sources.tables import stored


def _values(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, value) of all non-null cells, as text."""
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns))
    return df.select(F.lit(table).alias("table_name"), F.inline(cells)).where("value is not null")


def foreign_key_candidates(tables: Mapping[str, DataFrame], keys: Mapping[str, str], missing: float = 0.05) -> DataFrame:
    """Columns whose values nearly all occur in the key of another table.

    `keys` names the key column of each parent table. One row per column (no key of its own table) and parent, if at
    most the share `missing` of the column's non-null rows names no key: table_name, column_name, parent_table,
    filled_rows, orphan_rows, and coverage, the share of the parent's distinct keys that occur in the column.

    All tables are read once and every distinct value is looked at once, with the columns and keys that hold it; no
    column is joined with another. Texts longer than any key are only counted.
    """
    longest = reduce(DataFrame.unionByName, (
        tables[t].agg(F.max(F.length(F.col(f"`{k}`").cast("string"))).alias("n")) for t, k in keys.items())).agg(F.max("n")).first()[0] or 0
    cells = reduce(DataFrame.unionByName, (_values(df, name) for name, df in tables.items()))
    cells = cells.withColumn("value", F.when(F.length("value") <= longest, F.col("value")))
    # Counted per column first: a value may stand in most rows of a table.
    counts = stored(cells.groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n")), "values")
    is_key = reduce(lambda a, b: a | b, ((F.col("table_name") == t) & (F.col("column_name") == k) for t, k in keys.items()))
    # At most one entry per column of all tables.
    entry = F.struct("table_name", "column_name", "n")
    holders = counts.where("value is not null").groupBy("value").agg(
        F.collect_list(F.when(is_key, F.col("table_name"))).alias("parents"), F.collect_list(F.when(~is_key, entry)).alias("columns"))
    pairs = holders.select(F.explode("parents").alias("parent_table"), "columns").select("parent_table", F.inline("columns"))
    pairs = pairs.where("table_name != parent_table")
    found = pairs.groupBy("table_name", "column_name", "parent_table").agg(F.sum("n").alias("known"), F.count("*").alias("covered"))
    # A row for each column, or for each key.
    filled = counts.where(~is_key).groupBy("table_name", "column_name").agg(F.sum("n").alias("filled_rows"))
    sizes = counts.where(is_key).groupBy(F.col("table_name").alias("parent_table")).agg(F.count("*").alias("keys"))
    rows = found.join(F.broadcast(filled), ["table_name", "column_name"]).join(F.broadcast(sizes), "parent_table")
    orphans = F.col("filled_rows") - F.col("known")
    return rows.where(orphans <= F.col("filled_rows") * F.lit(missing)).select(
        "table_name", "column_name", "parent_table", "filled_rows", orphans.alias("orphan_rows"), (F.col("covered") / F.col("keys")).alias("coverage"))
