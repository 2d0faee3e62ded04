"""Completeness, uniqueness and foreign-key checks over a set of tables.

Each check yields rows `(table, metric, error_count, total, error_rate, status)`.
`error_rate` is rounded half up to four places; status is decided on the unrounded
rate with a strict `>`. Every check is one lazy aggregate, so a whole rule set
compiles to a single DataFrame and runs as one job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.numbers import ratio, ratio_half_up

PASS, FAIL, SKIPPED = "PASS", "FAIL", "SKIPPED"
CHECK_COLUMNS = ["table", "metric", "error_count", "total", "error_rate", "status"]


@dataclass(frozen=True)
class ForeignKey:
    """`column` of the child table must hold a value of `parent_key` in table `parent`."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableRule:
    """Declared primary key (one or more columns) and foreign keys of one table."""

    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)


@dataclass(frozen=True)
class Thresholds:
    """Pass limits: completeness is the minimum share of filled cells, the others maximum error rates."""

    completeness: float = 0.90
    uniqueness: float = 0.0
    foreign_key: float = 0.05

    @property
    def max_null_rate(self) -> float:
        # Evaluated in double precision: 1 - 0.90 is 0.09999999999999998, so exactly 10 % nulls fails.
        return 1 - self.completeness


def _finish(agg: DataFrame, table: str, metric: str, limit: float) -> DataFrame:
    """Turn a one-row aggregate with `errors` and `total` into a check row."""
    errors, total = F.coalesce(F.col("errors"), F.lit(0)), F.coalesce(F.col("total"), F.lit(0))
    return agg.select(
        F.lit(table).alias("table"),
        F.lit(metric).alias("metric"),
        errors.cast("long").alias("error_count"),
        total.cast("long").alias("total"),
        ratio_half_up(errors, total, 4).alias("error_rate"),
        F.when(ratio(errors, total) > F.lit(limit), F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
    )


def skipped(spark, table: str, metric: str) -> DataFrame:
    """The row reported for a check whose column is absent."""
    return spark.createDataFrame(
        [(table, metric, 0, 0, 0.0, SKIPPED)],
        "table string, metric string, error_count bigint, total bigint, error_rate double, status string",
    )


def null_cells(df: DataFrame) -> Column:
    """Number of SQL-null cells in the current row (one SQL expression, however wide the table)."""
    if not df.columns:
        return F.lit(0).cast("long")
    quoted = ["`" + c.replace("`", "``") + "`" for c in df.columns]
    return F.expr(" + ".join(f"CAST({q} IS NULL AS BIGINT)" for q in quoted))


def check_completeness(df: DataFrame, table: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Null cells over rows x columns; fails when the share exceeds `1 - completeness`."""
    agg = df.agg(F.sum(null_cells(df)).alias("errors"), F.count(F.lit(1)).alias("rows"))
    agg = agg.select("errors", (F.col("rows") * len(df.columns)).alias("total"))
    return _finish(agg, table, "completeness", thresholds.max_null_rate)


def _key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    # Partial aggregation collapses hot keys (nulls included) before the shuffle.
    return df.groupBy(*[F.col(f"`{k}`") for k in key]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(null_cells(df)).alias("nulls")
    )


def check_uniqueness(df: DataFrame, table: str, key: Sequence[str], thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Key values seen in more than one row, over rows. Null is one value; absent columns give SKIPPED."""
    key = [key] if isinstance(key, str) else list(key)
    if not key or any(k not in df.columns for k in key):
        return skipped(df.sparkSession, table, "uniqueness")
    agg = _key_counts(df, key).agg(F.count_if(F.col("n") > 1).alias("errors"), F.sum("n").alias("total"))
    return _finish(agg, table, "uniqueness", thresholds.uniqueness)


def check_table(df: DataFrame, table: str, key: Sequence[str], thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Completeness and uniqueness of one table from a single scan and one shuffle on the key."""
    key = [key] if isinstance(key, str) else list(key)
    if not key or any(k not in df.columns for k in key):
        rows = check_completeness(df, table, thresholds)
        return rows.unionByName(check_uniqueness(df, table, key, thresholds)) if key else rows
    stats = _key_counts(df, key).agg(
        F.sum("n").alias("rows"), F.sum("nulls").alias("nulls"), F.count_if(F.col("n") > 1).alias("dups")
    )
    width = len(df.columns)
    both = stats.select(
        F.inline(
            F.array(
                F.struct(F.lit("completeness").alias("metric"), F.col("nulls").alias("errors"),
                         (F.col("rows") * width).alias("total"), F.lit(thresholds.max_null_rate).alias("limit")),
                F.struct(F.lit("uniqueness").alias("metric"), F.col("dups").alias("errors"),
                         F.col("rows").alias("total"), F.lit(float(thresholds.uniqueness)).alias("limit")),
            )
        )
    )
    errors, total = F.coalesce(F.col("errors"), F.lit(0)), F.coalesce(F.col("total"), F.lit(0))
    return both.select(
        F.lit(table).alias("table"),
        F.col("metric"),
        errors.cast("long").alias("error_count"),
        total.cast("long").alias("total"),
        ratio_half_up(errors, total, 4).alias("error_rate"),
        F.when(ratio(errors, total) > F.col("limit"), F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
    )


def check_foreign_key(
    child: DataFrame,
    table: str,
    column: str,
    parent: DataFrame,
    parent_key: str,
    thresholds: Thresholds = Thresholds(),
    ignore_nulls: bool = False,
    compare: str = "text",
) -> DataFrame:
    """Child rows whose value matches no parent key; metric `fk_<column>`.

    Values are compared as text by default (`compare='native'` compares typed values), and
    a null child value is an orphan unless `ignore_nulls`. The child is first reduced to one
    row per distinct value, so hot keys and nulls cost one row each in the join.
    """
    metric = f"fk_{column}"
    if column not in child.columns or parent_key not in parent.columns:
        return skipped(child.sparkSession, table, metric)
    as_key = (lambda c: c.cast("string")) if compare == "text" else (lambda c: c)
    src = child.where(F.col(f"`{column}`").isNotNull()) if ignore_nulls else child
    counts = src.groupBy(as_key(F.col(f"`{column}`")).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(as_key(F.col(f"`{parent_key}`")).alias("pk")).where(F.col("pk").isNotNull()).distinct()
    joined = counts.join(keys, counts["k"] == keys["pk"], "left")
    agg = joined.agg(
        F.sum(F.when(F.col("pk").isNull(), F.col("n")).otherwise(F.lit(0))).alias("errors"),
        F.sum("n").alias("total"),
    )
    return _finish(agg, table, metric, thresholds.foreign_key)


_INTEGRAL = ("tinyint", "smallint", "int", "bigint")


def _key_columns(df: DataFrame, key: Sequence[str]) -> tuple[Column, Column]:
    """The key as (integer, text): a single integral key travels as a long, any other key as
    text (injective for the key's own type); the unused one is null."""
    if len(key) == 1:
        c = F.col(f"`{key[0]}`")
        if df.schema[key[0]].dataType.simpleString() in _INTEGRAL:
            return c.cast("long"), F.lit(None).cast("string")
        return F.lit(None).cast("long"), c.cast("string")
    return F.lit(None).cast("long"), F.to_json(F.struct(*[F.col(f"`{k}`") for k in key]))


def _finish_rows(df: DataFrame) -> DataFrame:
    """Check rows from columns table, metric, errors, total, limit."""
    errors, total = F.coalesce(F.col("errors"), F.lit(0)), F.coalesce(F.col("total"), F.lit(0))
    return df.select(
        F.col("table"),
        F.col("metric"),
        errors.cast("long").alias("error_count"),
        total.cast("long").alias("total"),
        ratio_half_up(errors, total, 4).alias("error_rate"),
        F.when(ratio(errors, total) > F.col("limit"), F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
    )


def run_checks(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableRule],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """All declared checks of a table set as one lazy DataFrame.

    Completeness for every table, uniqueness where a key is declared, and each foreign key
    whose parent table is in the set (a foreign key to an unloaded parent gives no row).

    The plan reads each table once. All tables are reduced together to one row per
    (table, key value) carrying the row count and null cells; that one grouping gives
    completeness, uniqueness and, for parents referenced by their declared key, the set of
    parent keys. Foreign-key values of every child are reduced to one row per
    (foreign key, value) before a single join against those parent keys, so hot keys and
    nulls cost one row each whatever their frequency. Tables and foreign keys travel through
    the shuffles as small integer ids, and integral keys as longs (for integers, equal text
    and equal value are the same test).
    """
    if not tables:
        raise ValueError("run_checks needs at least one table")
    spark = next(iter(tables.values())).sparkSession
    names = list(tables)
    tid = {name: i for i, name in enumerate(names)}
    meta_rows, fk_meta_rows, skipped_rows = [], [], []
    keyed_parts, fk_parts, extra_parents = [], [], {}
    for name, df in tables.items():
        rule = rules.get(name, TableRule())
        key = list(rule.key)
        has_key = bool(key) and all(k in df.columns for k in key)
        meta_rows.append((tid[name], name, len(df.columns), thresholds.max_null_rate, has_key))
        if key and not has_key:
            skipped_rows.append((name, "uniqueness"))
        kl, ks = _key_columns(df, key) if has_key else (F.lit(None).cast("long"), F.lit(None).cast("string"))
        keyed_parts.append(df.select(F.lit(tid[name]).alias("t"), kl.alias("kl"), ks.alias("ks"),
                                     null_cells(df).alias("nulls")))
        fk_values = []
        for fk in rule.foreign_keys:
            if fk.parent not in tables:
                continue
            metric = f"fk_{fk.column}"
            parent = tables[fk.parent]
            if fk.column not in df.columns or fk.parent_key not in parent.columns:
                skipped_rows.append((name, metric))
                continue
            integral = (df.schema[fk.column].dataType.simpleString() in _INTEGRAL
                        and parent.schema[fk.parent_key].dataType.simpleString() in _INTEGRAL)
            parent_rule = rules.get(fk.parent, TableRule())
            by_key = tuple(parent_rule.key) == (fk.parent_key,) and (
                integral or parent.schema[fk.parent_key].dataType.simpleString() not in _INTEGRAL)
            if by_key:
                ref = tid[fk.parent]
            else:
                ref = len(names) + len(extra_parents)
                pk = F.col(f"`{fk.parent_key}`")
                extra_parents[ref] = parent.select(
                    F.lit(ref).alias("t"), (pk.cast("long") if integral else F.lit(None).cast("long")).alias("kl"),
                    (F.lit(None).cast("string") if integral else pk.cast("string")).alias("ks"))
            fid = len(fk_meta_rows)
            fk_meta_rows.append((fid, name, metric, thresholds.foreign_key))
            v = F.col(f"`{fk.column}`")
            fk_values.append(F.struct(
                F.lit(fid).alias("f"), F.lit(ref).alias("ref"),
                (v.cast("long") if integral else F.lit(None).cast("long")).alias("vl"),
                (F.lit(None).cast("string") if integral else v.cast("string")).alias("vs")))
        if fk_values:
            fk_parts.append(df.select(F.inline(F.array(*fk_values))))

    keyed = reduce(DataFrame.unionByName, keyed_parts)
    per_key = keyed.groupBy("t", "kl", "ks").agg(F.count(F.lit(1)).alias("n"), F.sum("nulls").alias("nulls"))
    per_table = per_key.groupBy("t").agg(
        F.sum("n").alias("rows"), F.sum("nulls").alias("nulls"), F.count_if(F.col("n") > 1).alias("dups")
    )
    meta = spark.createDataFrame(meta_rows, "t int, table string, width int, null_limit double, keyed boolean")
    table_rows = meta.join(per_table, "t", "left").select(
        "table",
        F.inline(F.array(
            F.struct(F.lit("completeness").alias("metric"), F.col("nulls").alias("errors"),
                     (F.col("rows") * F.col("width")).alias("total"), F.col("null_limit").alias("limit"),
                     F.lit(True).alias("emit")),
            F.struct(F.lit("uniqueness").alias("metric"), F.col("dups").alias("errors"),
                     F.col("rows").alias("total"), F.lit(float(thresholds.uniqueness)).alias("limit"),
                     F.col("keyed").alias("emit")),
        )),
    ).where("emit")
    results = [_finish_rows(table_rows)]

    if fk_meta_rows:
        values = reduce(DataFrame.unionByName, fk_parts)
        counts = values.groupBy("f", "ref", "vl", "vs").agg(F.count(F.lit(1)).alias("n"))
        parent_keys = per_key.where(F.col("kl").isNotNull() | F.col("ks").isNotNull()).select(
            F.col("t").alias("pt"), F.col("kl").alias("pl"), F.col("ks").alias("ps"))
        for extra in extra_parents.values():
            parent_keys = parent_keys.unionByName(
                extra.where(F.col("kl").isNotNull() | F.col("ks").isNotNull()).distinct().select(
                    F.col("t").alias("pt"), F.col("kl").alias("pl"), F.col("ks").alias("ps")))
        cond = ((counts["ref"] == parent_keys["pt"]) & counts["vl"].eqNullSafe(parent_keys["pl"])
                & counts["vs"].eqNullSafe(parent_keys["ps"]) & (counts["vl"].isNotNull() | counts["vs"].isNotNull()))
        joined = counts.join(parent_keys, cond, "left")
        fk_stats = joined.groupBy("f").agg(
            F.sum(F.when(F.col("pt").isNull(), F.col("n")).otherwise(F.lit(0))).alias("errors"),
            F.sum("n").alias("total"),
        )
        fk_meta = spark.createDataFrame(fk_meta_rows, "f int, table string, metric string, limit double")
        results.append(_finish_rows(fk_meta.join(fk_stats, "f", "left")))
    if skipped_rows:
        results.append(spark.createDataFrame(
            [(t, m, 0, 0, 0.0, SKIPPED) for t, m in skipped_rows],
            "table string, metric string, error_count bigint, total bigint, error_rate double, status string",
        ))
    return reduce(DataFrame.unionByName, results).select(*CHECK_COLUMNS)
