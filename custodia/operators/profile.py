"""Column profiling of table sets as Spark jobs.

Per-table statistics that are plain aggregates (counts, nulls, moments, text measures) run as
one aggregate per table. Statistics over distinct values (cardinality, top values, quantiles,
histograms) go through a long "value count" table, one row per (table, column, value), built
with map-side partial aggregation, so hot values cost one row per partition. Nothing is
gathered per column in a single task: top-k runs in two stages and exact ranks use
range-partitioned running sums (`custodia.operators.ordering`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.datetime import DATETIME_TEXT, parse_utc_text, utc_date, without_zone_as_utc
from custodia.functions.text import as_text
from custodia.operators.ordering import cumulative_counts, weighted_quantiles
from custodia.sources.tables import stored

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)
CATEGORICAL_MAX_DISTINCT = 50
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
HISTOGRAM_BINS = 10
TOP_K = 10


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _q(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _s(text: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


class _Ids:
    """Integer ids for (table, column) pairs, so long-form cells carry one int instead of two names."""

    def __init__(self, spark):
        self.spark, self.rows = spark, []

    def id(self, table: str, column: str) -> int:
        self.rows.append((len(self.rows), table, column))
        return len(self.rows) - 1

    def names(self) -> DataFrame:
        """(_id, table_name, column_name): one row per column, small enough to broadcast."""
        return F.broadcast(self.spark.createDataFrame(self.rows, "_id int, table_name string, column_name string"))


def _long_ids(df: DataFrame, ids: "_Ids", table: str, items: Sequence[tuple[str, Column]],
              value_name: str = "value") -> DataFrame:
    """One row per (row, column): the column's integer id and the value."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(ids.id(table, n)).alias("_id"), v.alias(value_name)) for n, v in items])))


# ---------------------------------------------------------------------------------------------
# Inspection: shape, nulls, numeric summary, completeness, catalog (one aggregate per table)


def column_stats(df: DataFrame, table: str) -> DataFrame:
    """One row per table: row_count, null counts of every column, mean/min/max of numeric columns.

    Built as SQL expression text: one aggregate call per table whatever its width.
    """
    nums = set(numeric_columns(df))
    aggs = ["count(1) AS row_count"]
    aggs += [f"count_if({_q(c)} IS NULL) AS n{i}" for i, c in enumerate(df.columns)]
    for i, c in enumerate(df.columns):
        if c in nums:
            x = f"CAST({_q(c)} AS DOUBLE)"
            aggs += [f"avg({x}) AS a{i}", f"min({x}) AS lo{i}", f"max({x}) AS hi{i}"]
    one = df.selectExpr(*aggs)
    nulls = ", ".join(f"named_struct('column_name', {_s(c)}, 'null_count', n{i})" for i, c in enumerate(df.columns))
    numeric = ", ".join(
        f"named_struct('column_name', {_s(c)}, 'mean', a{i}, 'min', lo{i}, 'max', hi{i})"
        for i, c in enumerate(df.columns) if c in nums)
    empty_numeric = "CAST(array() AS array<struct<column_name:string,mean:double,min:double,max:double>>)"
    return one.selectExpr(
        f"{_s(table)} AS table_name", "row_count", f"{len(df.columns)} AS column_count",
        f"CAST(array({', '.join(_s(c) for c in df.columns)}) AS array<string>) AS columns",
        f"array({nulls}) AS nulls",
        f"array({numeric}) AS numeric" if nums else f"{empty_numeric} AS numeric",
    )


def catalog_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([column_stats(df, name) for name, df in tables.items()])


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, column count and column names per table."""
    return catalog_stats(tables).select(
        "table_name", "row_count", F.col("column_count").cast("int"), F.col("columns").alias("column_names")
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """SQL nulls per column (0 included)."""
    return catalog_stats(tables).select("table_name", F.inline("nulls")).select(
        "table_name", "column_name", F.col("null_count").cast("long")
    )


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Mean, min and max of every integer, floating or decimal column, as double."""
    return catalog_stats(tables).select("table_name", F.inline("numeric"))


def column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: columns with nulls, complete columns, and the names of the columns with nulls."""
    stats = catalog_stats(tables)
    with_nulls = F.filter("nulls", lambda s: s["null_count"] > 0)
    return stats.select(
        "table_name",
        F.size(with_nulls).cast("int").alias("columns_with_nulls"),
        (F.col("column_count") - F.size(with_nulls)).cast("int").alias("complete_columns"),
        F.transform(with_nulls, lambda s: s["column_name"]).alias("null_columns"),
    )


def metadata_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One catalog record per table with nested null counts and numeric statistics."""
    stats = catalog_stats(tables)
    return stats.select(
        "table_name", "row_count", F.col("column_count").cast("int"), "columns",
        F.map_from_entries(F.transform("nulls", lambda s: F.struct(s["column_name"], s["null_count"].cast("long"))))
        .alias("null_counts"),
        F.map_from_entries(F.transform(
            "numeric", lambda s: F.struct(s["column_name"], F.struct(s["mean"].alias("mean"), s["min"].alias("min"),
                                                                     s["max"].alias("max")))
        )).alias("numeric_stats"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows: unordered by default (the limit reaches the scan), or the n smallest by
    `order_by` for a repeatable look (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


# ---------------------------------------------------------------------------------------------
# Distinct values


def _value_counts_ids(tables: Mapping[str, DataFrame], keep_nulls: bool = False) -> tuple[DataFrame, "_Ids"]:
    """(_id, value text, count) over every cell (nulls as one null value when `keep_nulls`),
    and the id-to-name map."""
    ids = _Ids(next(iter(tables.values())).sparkSession)
    parts = []
    for name, df in tables.items():
        if not df.columns:
            continue
        items = [(f.name, as_text(_c(f.name), f.dataType)) for f in df.schema.fields]
        parts.append(_long_ids(df, ids, name, items))
    cells = _union(parts)
    if not keep_nulls:
        cells = cells.where(F.col("value").isNotNull())
    return cells.groupBy("_id", "value").agg(F.count(F.lit(1)).alias("count")), ids


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name, value text) with its row count; nulls left out."""
    vc, ids = _value_counts_ids(tables)
    return vc.join(ids.names(), "_id").select("table_name", "column_name", "value", "count")


def _columns_frame(tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, i, f.name, f.dataType.simpleString()) for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, type string")


def _distinct_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    vc, ids = _value_counts_ids(tables)
    stats = vc.groupBy("_id").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.count_if(F.col("count") == 1).alias("unique_count"))
    return stats.join(ids.names(), "_id").drop("_id")


def _text_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per string column: non-null values that are not date-time text, and that are not URLs."""
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            v = _q(c)
            parsed = (f"CASE WHEN {v} RLIKE {_s(DATETIME_TEXT)} THEN try_to_timestamp(concat("
                      f"regexp_extract({v}, {_s(DATETIME_TEXT)}, 1), ' ', "
                      f"CASE WHEN regexp_extract({v}, {_s(DATETIME_TEXT)}, 2) = '' THEN '00:00:00' "
                      f"ELSE regexp_extract({v}, {_s(DATETIME_TEXT)}, 2) END, 'Z'), 'yyyy-MM-dd HH:mm:ssX') END")
            aggs += [f"count_if({v} IS NOT NULL AND ({parsed}) IS NULL) AS d{i}",
                     f"count_if({v} IS NOT NULL AND NOT {v} RLIKE '^https?://') AS u{i}"]
        structs = ", ".join(f"named_struct('column_name', {_s(c)}, 'not_datetime', d{i}, 'not_url', u{i})"
                            for i, c in enumerate(cols))
        parts.append(df.selectExpr(*aggs).selectExpr(f"{_s(name)} AS table_name", f"inline(array({structs}))"))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, not_datetime bigint, not_url bigint")
    return _union(parts)


def profile_types(tables: Mapping[str, DataFrame], distinct: DataFrame | None = None) -> DataFrame:
    """Logical kind of every column (first rule that holds) and its exact distinct count.

    empty: no non-null value; numeric; boolean; datetime: date/timestamp type or text whose
    every value is date-time text; url: text whose every value starts with http(s)://;
    categorical: text with at most 50 distinct values; text otherwise. `distinct` may supply
    the distinct counts (e.g. the output of `profile_cardinality`) to save a pass.
    """
    cols = _columns_frame(tables)
    distinct = (_distinct_stats(tables) if distinct is None
                else distinct.select("table_name", "column_name", "distinct_count"))
    checks = _text_checks(tables)
    j = cols.join(distinct, ["table_name", "column_name"], "left").join(checks, ["table_name", "column_name"], "left")
    d = F.coalesce(F.col("distinct_count"), F.lit(0))
    t = F.col("type")
    numeric = t.rlike("^(tinyint|smallint|int|bigint|float|double|decimal.*)$")
    kind = (
        F.when(d == 0, "empty")
        .when(numeric, "numeric")
        .when(t == "boolean", "boolean")
        .when(t.isin("date", "timestamp", "timestamp_ntz"), "datetime")
        .when((t == "string") & (F.col("not_datetime") == 0), "datetime")
        .when((t == "string") & (F.col("not_url") == 0), "url")
        .when((t == "string") & (d <= CATEGORICAL_MAX_DISTINCT), "categorical")
        .when(t == "string", "text")
        .otherwise("other")
    )
    return j.select("table_name", "column_name", kind.alias("kind"), d.cast("long").alias("distinct_count"))


def profile_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values and share, values seen once, and missing share per column,
    all from one pass of (column, value) counts with nulls kept as one value."""
    vc, ids = _value_counts_ids(tables, keep_nulls=True)
    filled = F.col("value").isNotNull()
    stats = vc.groupBy("_id").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(~filled, F.col("count")).otherwise(F.lit(0))).alias("null_count"),
        F.count_if(filled).alias("distinct_count"),
        F.count_if(filled & (F.col("count") == 1)).alias("unique_count"),
    ).join(ids.names(), "_id")
    # Columns of empty tables have no cells; they come from the schema with zero counts.
    j = _columns_frame(tables).join(stats.drop("_id"), ["table_name", "column_name"], "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    nulls = F.coalesce(F.col("null_count"), F.lit(0)).cast("long")
    d = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long")
    u = F.coalesce(F.col("unique_count"), F.lit(0)).cast("long")
    filled_rows = rows - nulls
    return j.select(
        "table_name", "column_name", rows.alias("row_count"), nulls.alias("null_count"), d.alias("distinct_count"),
        F.when(filled_rows > 0, d / filled_rows).alias("distinct_share"),
        u.alias("unique_count"),
        F.when(rows > 0, nulls / rows).otherwise(F.lit(0.0)).alias("missing_share"),
    )


def approx_profile_cardinality(tables: Mapping[str, DataFrame], sketch_bits: int = 14) -> DataFrame:
    """Distinct values per column from theta sketches, in one pass.

    Cells are reshaped to (column id, value) and sketched per column: each task keeps one sketch per
    column and only sketches cross the shuffle, so memory is bounded by the column count. Columns with
    fewer than 2^`sketch_bits` distinct values are exact; above, the error is about one per cent. Values are
    marked first, as sketches leave out empty text.
    """
    group = ["table_name", "column_name"]
    ids = _Ids(next(iter(tables.values())).sparkSession)
    parts = [_long_ids(df, ids, name, [(f.name, as_text(_c(f.name), f.dataType)) for f in df.schema.fields])
             for name, df in tables.items() if df.columns]
    sketched = _union(parts).groupBy("_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("value").isNull()).alias("null_count"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "value"), sketch_bits)).alias("approx_distinct"),
    ).join(ids.names(), "_id").drop("_id")
    return _columns_frame(tables).join(sketched, group, "left").select(*group, *[
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "approx_distinct")
    ])


def profile_top_values(tables: Mapping[str, DataFrame], k: int = TOP_K, buckets: int | None = None) -> DataFrame:
    """The k most frequent values of every column (ties by value in code-point order).

    Two stages: a top-k inside each of `buckets` hash buckets of a column's values (default: the
    session's shuffle partitions, at least 64), then a top-k over the at most buckets x k
    survivors, so no task holds a whole column.
    """
    if buckets is None:
        spark = next(iter(tables.values())).sparkSession
        buckets = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")))
    vc, ids = _value_counts_ids(tables)
    order = [F.desc("count"), F.asc("value")]
    local = vc.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    local = local.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_id", "_b").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn(
        "rank", F.row_number().over(Window.partitionBy("_id").orderBy(*order))
    ).where(F.col("rank") <= k)
    return ranked.join(ids.names(), "_id").select(
        "table_name", "column_name", F.col("rank").cast("int"), "value", F.col("count").cast("long"))


def profile_extreme_values(tables: Mapping[str, DataFrame], k: int = TOP_K) -> DataFrame:
    """The k smallest and k largest distinct values of every column, with their counts.

    Numbers are ordered by value; text, dates and times as text, which for the latter is their order in time.
    As in `profile_top_values`, ranking runs in two stages, so that no task holds a whole column.
    """
    vc, ids = _value_counts_ids(tables)
    numeric = [(name, f.name) for name, df in tables.items() for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]
    spark = next(iter(tables.values())).sparkSession
    kinds = spark.createDataFrame(numeric or [("", "")], "table_name string, column_name string").withColumn("numeric", F.lit(True))
    # One row per column.
    names = ids.names().join(F.broadcast(kinds), ["table_name", "column_name"], "left")
    number = F.when(F.col("numeric"), F.col("value"))
    # Exact digits decide between whole numbers that are equal as doubles.
    keys = [number.try_cast("double"), number.try_cast("decimal(38,10)"), F.col("value")]
    vc = vc.join(F.broadcast(names), "_id").where("numeric is null or value <> 'NaN'")
    vc = vc.withColumns({f"_k{i}": key for i, key in enumerate(keys)})
    vc = vc.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(max(64, int(spark.conf.get("spark.sql.shuffle.partitions"))))))
    sides = []
    for side, way in (("smallest", F.asc), ("largest", F.desc)):
        order = [way(f"_k{i}") for i in range(len(keys))]
        local = vc.withColumn("_r", F.row_number().over(Window.partitionBy("_id", "_b").orderBy(*order))).where(F.col("_r") <= k)
        rank = F.row_number().over(Window.partitionBy("_id").orderBy(*order))
        sides.append(local.withColumn("rank", rank).where(F.col("rank") <= k).withColumn("side", F.lit(side)))
    return _union(sides).select("table_name", "column_name", "side", F.col("rank").cast("int"), "value", F.col("count").cast("long"))


# ---------------------------------------------------------------------------------------------
# Numeric columns


def profile_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Sum, mean, sample variance and deviation, CV, population skewness and excess kurtosis,
    and counts of zeros, negatives and infinities per numeric column (one aggregate per table)."""
    parts = []
    for name, df in tables.items():
        nums = numeric_columns(df)
        if not nums:
            continue
        aggs = []
        for i, c in enumerate(nums):
            x = f"CAST({_q(c)} AS DOUBLE)"
            aggs += [f"count({x}) AS n{i}", f"sum({x}) AS s{i}", f"avg({x}) AS m{i}", f"var_samp({x}) AS v{i}",
                     f"stddev_samp({x}) AS sd{i}", f"skewness({x}) AS sk{i}", f"kurtosis({x}) AS k{i}",
                     f"var_pop({x}) AS vp{i}", f"count_if({x} = 0) AS z{i}", f"count_if({x} < 0) AS neg{i}",
                     f"count_if(abs({x}) = CAST('Infinity' AS DOUBLE)) AS inf{i}"]
        structs = ", ".join(
            f"named_struct('column_name', {_s(c)}, 'n', n{i}, 'sum', s{i}, 'mean', m{i}, 'variance', v{i}, "
            f"'stddev', sd{i}, 'cv', CASE WHEN m{i} != 0 AND sd{i} IS NOT NULL THEN sd{i} / m{i} END, "
            f"'skewness', CASE WHEN vp{i} > 0 THEN sk{i} END, 'kurtosis', CASE WHEN vp{i} > 0 THEN k{i} END, "
            f"'zeros', z{i}, 'negatives', neg{i}, 'infinities', inf{i})"
            for i, c in enumerate(nums))
        parts.append(df.selectExpr(*aggs).selectExpr(f"{_s(name)} AS table_name", f"inline(array({structs}))"))
    return _union(parts).select(
        "table_name", "column_name", F.col("n").cast("long"), "sum", "mean", "variance", "stddev", "cv",
        "skewness", "kurtosis", F.col("zeros").cast("long"), F.col("negatives").cast("long"),
        F.col("infinities").cast("long"),
    )


def _numeric_value_counts(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, "_Ids"]:
    """(_id, x, n): value counts of every numeric column, and the id-to-name map."""
    ids = _Ids(next(iter(tables.values())).sparkSession)
    parts = [_long_ids(df, ids, name, [(c, _c(c).cast("double")) for c in numeric_columns(df)], "x")
             for name, df in tables.items() if numeric_columns(df)]
    vc = (_union(parts).where(F.col("x").isNotNull())
          .groupBy("_id", "x").agg(F.count(F.lit(1)).alias("n")))
    return vc, ids


def _quantiles(vc: DataFrame, group: list[str]) -> DataFrame:
    """Exact quantiles per column from running sums over ranges; memory does not grow with
    the number of distinct values of a column."""
    q = weighted_quantiles(vc, group, "x", QUANTILES)
    wide = q.groupBy(*group).agg(*[
        F.max(F.when(F.abs(F.col("p") - p) < 1e-9, F.col("q"))).alias(f"p{round(p * 100):02d}") for p in QUANTILES
    ])
    extremes = vc.groupBy(*group).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    med = wide.select(*group, F.col("p50").alias("_med"))
    dev = (vc.join(F.broadcast(med), group)
           .groupBy(*group, F.abs(F.col("x") - F.col("_med")).alias("d")).agg(F.sum("n").alias("n")))
    mad = weighted_quantiles(dev, group, "d", [0.5]).select(*group, F.col("q").alias("mad"))
    return wide.join(extremes, group).join(mad, group)


def profile_quantiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exact 5/25/50/75/95 % quantiles (linear interpolation), range, IQR and median absolute
    deviation of every numeric column.

    Values are first reduced to value counts, which are stored once for all that follows.
    """
    vc, ids = _numeric_value_counts(tables)
    stats = _quantiles(stored(vc, "value-counts"), ["_id"]).join(ids.names(), "_id").drop("_id")
    keys, cols = ["table_name", "column_name"], [f"p{round(p * 100):02d}" for p in QUANTILES]
    return _columns_numeric(tables).join(stats, keys, "left").select(
        *keys, *cols, (F.col("hi") - F.col("lo")).alias("range"), (F.col("p75") - F.col("p25")).alias("iqr"), "mad"
    )


def _columns_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, c) for name, df in tables.items() for c in numeric_columns(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def approx_profile_quantiles(tables: Mapping[str, DataFrame], accuracy: int = 1000) -> DataFrame:
    """Approximate 5/25/50/75/95 % quantiles from bounded-memory summaries (rank error at most
    n / accuracy), with exact min and max; one aggregate per table."""
    parts = []
    probs = "array(" + ", ".join(str(p) for p in QUANTILES) + ")"
    for name, df in tables.items():
        nums = numeric_columns(df)
        if not nums:
            continue
        aggs = []
        for i, c in enumerate(nums):
            x = f"CAST({_q(c)} AS DOUBLE)"
            aggs += [f"min({x}) AS lo{i}", f"max({x}) AS hi{i}", f"percentile_approx({x}, {probs}, {int(accuracy)}) AS q{i}"]
        structs = ", ".join(
            f"named_struct('column_name', {_s(c)}, 'min', lo{i}, "
            + ", ".join(f"'p{round(p * 100):02d}', q{i}[{j}]" for j, p in enumerate(QUANTILES))
            + f", 'max', hi{i})"
            for i, c in enumerate(nums))
        parts.append(df.selectExpr(*aggs).selectExpr(f"{_s(name)} AS table_name", f"inline(array({structs}))"))
    return _union(parts)


def profile_histogram(tables: Mapping[str, DataFrame], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of numeric, date (days) and timestamp (microseconds) columns.

    Empty bins appear with 0; a constant column gives one bin; an all-null column no row.
    """
    group = ["_id"]
    ids = _Ids(next(iter(tables.values())).sparkSession)
    parts = []
    for name, df in tables.items():
        items = []
        for f in df.schema.fields:
            if isinstance(f.dataType, NUMERIC):
                items.append((f.name, _c(f.name).cast("double")))
            elif isinstance(f.dataType, T.DateType):
                items.append((f.name, F.unix_date(_c(f.name)).cast("double")))
            elif isinstance(f.dataType, T.TimestampType):
                items.append((f.name, F.unix_micros(_c(f.name)).cast("double")))
            elif isinstance(f.dataType, T.TimestampNTZType):
                items.append((f.name, F.unix_micros(without_zone_as_utc(_c(f.name))).cast("double")))
        if items:
            parts.append(_long_ids(df, ids, name, items, "x"))
    vals = _union(parts).where(F.col("x").isNotNull())
    # One small row per column with its range; binning and counting then begin in the tasks that read.
    rng = vals.groupBy(*group).agg(F.min("x").alias("a"), F.max("x").alias("b"))
    w = (F.col("b") - F.col("a")) / bins
    binned = vals.join(F.broadcast(rng), group).select(
        *group,
        F.when(F.col("a") == F.col("b"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("x") - F.col("a")) / w) + 1, F.lit(bins))
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select(*group, "a", "b", F.explode(
        F.when(F.col("a") == F.col("b"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))
    ).alias("bin"))
    out = spine.join(counts, [*group, "bin"], "left").join(ids.names(), "_id")
    return out.select(
        "table_name", "column_name", "bin",
        (F.col("a") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


# ---------------------------------------------------------------------------------------------
# Text and dates

WHITESPACE = r"\p{IsWhite_Space}"


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lengths (code points), words (runs of non-white-space), and letters (L), decimal digits (Nd),
    white space and other characters of every string column; one aggregate per table."""
    parts = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            v = _q(c)
            aggs += [f"count({v}) AS n{i}", f"min(length({v})) AS lo{i}", f"avg(length({v})) AS m{i}",
                     f"max(length({v})) AS hi{i}", f"sum(length({v})) AS t{i}",
                     f"sum(regexp_count({v}, '[^\\\\p{{IsWhite_Space}}]+')) AS w{i}",
                     f"sum(regexp_count({v}, '\\\\p{{L}}')) AS l{i}",
                     f"sum(regexp_count({v}, '\\\\p{{Nd}}')) AS d{i}",
                     f"sum(regexp_count({v}, '\\\\p{{IsWhite_Space}}')) AS s{i}"]
        structs = ", ".join(
            f"named_struct('column_name', {_s(c)}, 'n', CAST(n{i} AS BIGINT), 'min_length', CAST(lo{i} AS INT), "
            f"'mean_length', m{i}, 'max_length', CAST(hi{i} AS INT), 'words', CAST(coalesce(w{i}, 0) AS BIGINT), "
            f"'letters', CAST(coalesce(l{i}, 0) AS BIGINT), 'digits', CAST(coalesce(d{i}, 0) AS BIGINT), "
            f"'whitespace', CAST(coalesce(s{i}, 0) AS BIGINT), "
            f"'other', CAST(coalesce(t{i} - l{i} - d{i} - s{i}, 0) AS BIGINT))"
            for i, c in enumerate(cols))
        parts.append(df.selectExpr(*aggs).selectExpr(f"{_s(name)} AS table_name", f"inline(array({structs}))"))
    return _union(parts)


def profile_datetime(tables: Mapping[str, DataFrame], text_columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Earliest, latest, span in days and distinct UTC days of date-like columns.

    Native date and timestamp columns always take part; `text_columns` names, per table, the
    text columns holding date-time text (by default those `profile_types` calls datetime).
    """
    if text_columns is None:
        kinds = profile_types(tables).where(F.col("kind") == "datetime").select("table_name", "column_name").collect()
        text_columns = {}
        for r in kinds:
            text_columns.setdefault(r.table_name, []).append(r.column_name)
    spark = next(iter(tables.values())).sparkSession
    ids = _Ids(spark)
    parts = []
    for name, df in tables.items():
        items = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.DateType):
                items.append((f.name, F.timestamp_micros(F.unix_date(_c(f.name)).cast("long") * 86_400_000_000)))
            elif isinstance(f.dataType, T.TimestampType):
                items.append((f.name, _c(f.name)))
            elif isinstance(f.dataType, T.TimestampNTZType):
                items.append((f.name, without_zone_as_utc(_c(f.name))))
            elif isinstance(f.dataType, T.StringType) and f.name in (text_columns.get(name) or []):
                items.append((f.name, parse_utc_text(_c(f.name))))
        if items:
            parts.append(_long_ids(df, ids, name, items, "ts"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, n bigint, min_ts timestamp, "
                                         "max_ts timestamp, span_days int, distinct_days bigint")
    vals = _union(parts).where(F.col("ts").isNotNull())
    per_day = vals.groupBy("_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    out = per_day.groupBy("_id").agg(
        F.sum("n").alias("n"), F.min("lo").alias("min_ts"), F.max("hi").alias("max_ts"),
        F.count(F.lit(1)).alias("distinct_days")).join(ids.names(), "_id")
    return out.select(
        "table_name", "column_name", F.col("n").cast("long"), "min_ts", "max_ts",
        F.datediff(utc_date(F.col("max_ts")), utc_date(F.col("min_ts"))).cast("int").alias("span_days"),
        F.col("distinct_days").cast("long"),
    )


# ---------------------------------------------------------------------------------------------
# Pairs of columns


def _pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def profile_pair_bins(tables: Mapping[str, DataFrame], bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per combination of bins for every pair of numeric columns, with the bins of `profile_histogram`.

    Each task counts at most `bins` x `bins` combinations a pair before anything is shuffled.
    """
    parts = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if len(cols) < 2:
            continue
        # One row: the smallest and largest value of each column.
        ends = df.agg(*(f(_c(c).cast("double")).alias(f"{f.__name__}{i}") for i, c in enumerate(cols) for f in (F.min, F.max))).first()

        def place(i: int) -> Column:
            low, high, x = ends[f"min{i}"], ends[f"max{i}"], _c(cols[i]).cast("double")
            if low is None or low == high:
                return F.when(x.isNotNull(), 1)
            bin = F.least(F.floor((x - low) / ((high - low) / bins)) + 1, F.lit(bins)).cast("int")
            return F.when(x.isNotNull(), bin)

        placed = df.select(*(place(i).alias(f"b{i}") for i in range(len(cols))))
        pairs = F.array(*(
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"b{cols.index(a)}").alias("bin_a"),
                     F.col(f"b{cols.index(b)}").alias("bin_b")) for a, b in _pairs(cols)))
        parts.append(placed.select(F.lit(name).alias("table_name"), F.inline(pairs)).where("bin_a is not null and bin_b is not null"))
    keys = ["table_name", "column_a", "column_b", "bin_a", "bin_b"]
    return _union(parts).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def _pearson(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, from one aggregate per table."""
    parts = []
    for name, df in tables.items():
        aggs, structs = [], []
        for i, (a, b) in enumerate(_pairs(numeric_columns(df))):
            x, y = f"CAST({_q(a)} AS DOUBLE)", f"CAST({_q(b)} AS DOUBLE)"
            both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            aggs += [f"count_if({both}) AS n{i}", f"corr({x}, {y}) AS r{i}",
                     f"min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both}) AND "
                     f"min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both}) AS v{i}"]
            structs.append(f"named_struct('column_a', {_s(a)}, 'column_b', {_s(b)}, 'n', n{i}, "
                           f"'pearson', CASE WHEN v{i} THEN r{i} END, 'spearman', CAST(NULL AS DOUBLE))")
        if structs:
            parts.append(df.selectExpr(*aggs).selectExpr(f"{_s(name)} AS table_name", f"inline(array({', '.join(structs)}))"))
    if parts:
        return _union(parts)
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([], "table_name string, column_a string, column_b string, n bigint, "
                                     "pearson double, spearman double")


def profile_correlations(tables: Mapping[str, DataFrame], spearman: bool = True) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) of every pair of numeric columns per table,
    over rows where both are non-null; null when n < 2 or a column is constant there.

    Pairs of values are first reduced to weighted (x, y) points; ranks come from distributed
    running sums over the weighted values of each pair.
    """
    if not spearman:
        return _pearson(tables)
    group = ["table_name", "column_a", "column_b"]
    parts = []
    for name, df in tables.items():
        pairs = _pairs(numeric_columns(df))
        if not pairs:
            continue
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                     _c(a).cast("double").alias("x"), _c(b).cast("double").alias("y"))
            for a, b in pairs
        ]))))
    spark = next(iter(tables.values())).sparkSession
    if not parts:
        return spark.createDataFrame([], "table_name string, column_a string, column_b string, n bigint, "
                                         "pearson double, spearman double")
    pts = _union(parts).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    pts = pts.groupBy(*group, "x", "y").agg(F.count(F.lit(1)).alias("w"))
    xs = cumulative_counts(pts.groupBy(*group, "x").agg(F.sum("w").alias("w")), group, "x", "w").select(
        *group, "x", ((F.col("before") + F.col("through") + 1) / 2).alias("rx"))
    ys = cumulative_counts(pts.groupBy(*group, "y").agg(F.sum("w").alias("w")), group, "y", "w").select(
        *group, "y", ((F.col("before") + F.col("through") + 1) / 2).alias("ry"))
    ranked = pts.join(xs, [*group, "x"]).join(ys, [*group, "y"])
    # Weighted moments, centred on the per-pair means for numerical stability. Average ranks have the mean (n + 1) / 2.
    means = pts.groupBy(*group).agg(
        F.sum("w").alias("n"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mx"), (F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("my"),
    ).withColumns({r: (F.col("n") + 1) / 2 for r in ("mrx", "mry")})
    c = ranked.join(F.broadcast(means), group)
    dx, dy, drx, dry = (F.col("x") - F.col("mx")), (F.col("y") - F.col("my")), (F.col("rx") - F.col("mrx")), (
        F.col("ry") - F.col("mry"))
    m = c.groupBy(*group).agg(
        F.first("n").alias("n"),
        F.sum(F.col("w") * dx * dy).alias("sxy"), F.sum(F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("w") * dy * dy).alias("syy"),
        F.sum(F.col("w") * drx * dry).alias("rxy"), F.sum(F.col("w") * drx * drx).alias("rxx"),
        F.sum(F.col("w") * dry * dry).alias("ryy"),
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
    )
    ok = (F.col("n") >= 2) & (F.col("x0") < F.col("x1")) & (F.col("y0") < F.col("y1"))
    pairs_all = spark.createDataFrame(
        [(name, a, b) for name, df in tables.items() for a, b in _pairs(numeric_columns(df))],
        "table_name string, column_a string, column_b string")
    out = pairs_all.join(m, group, "left")
    return out.select(
        *group, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("pearson"),
        F.when(ok, F.col("rxy") / F.sqrt(F.col("rxx") * F.col("ryy"))).alias("spearman"),
    )


def profile_cramers_v(tables: Mapping[str, DataFrame], categorical: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Chi-squared and Cramér's V (no bias correction) of every pair of categorical columns per
    table, over rows where both are non-null; V is null when min(r, c) < 2.

    `categorical` names the columns per table (default: kinds categorical and boolean).
    """
    if categorical is None:
        rows = profile_types(tables).where(F.col("kind").isin("categorical", "boolean")).collect()
        categorical = {}
        for r in rows:
            categorical.setdefault(r.table_name, []).append(r.column_name)
    group = ["table_name", "column_a", "column_b"]
    spark = next(iter(tables.values())).sparkSession
    parts, all_pairs = [], []
    for name, df in tables.items():
        chosen = [c for c in df.columns if c in (categorical.get(name) or [])]
        pairs = _pairs(chosen)
        if not pairs:
            continue
        all_pairs += [(name, a, b) for a, b in pairs]
        fields = {f.name: f.dataType for f in df.schema.fields}
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                     as_text(_c(a), fields[a]).alias("va"), as_text(_c(b), fields[b]).alias("vb"))
            for a, b in pairs
        ]))))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_a string, column_b string, n bigint, "
                                         "chi2 double, cramers_v double")
    cells = (_union(parts).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
             .groupBy(*group, "va", "vb").agg(F.count(F.lit(1)).alias("o")))
    rows_t = cells.groupBy(*group, "va").agg(F.sum("o").alias("ri"))
    cols_t = cells.groupBy(*group, "vb").agg(F.sum("o").alias("cj"))
    j = cells.join(rows_t, [*group, "va"]).join(cols_t, [*group, "vb"])
    s = j.groupBy(*group).agg(
        F.sum("o").alias("n"), F.sum(F.col("o") * F.col("o") / (F.col("ri") * F.col("cj"))).alias("phi"),
        F.countDistinct("va").alias("r"), F.countDistinct("vb").alias("c"),
    )
    chi2 = F.col("n") * (F.col("phi") - 1)
    k = F.least("r", "c")
    pairs_df = spark.createDataFrame(all_pairs, "table_name string, column_a string, column_b string")
    out = pairs_df.join(s, group, "left")
    return out.select(
        *group, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n") > 0, F.greatest(chi2, F.lit(0.0))).alias("chi2"),
        F.when(k >= 2, F.sqrt(F.greatest(chi2, F.lit(0.0)) / (F.col("n") * (k - 1)))).alias("cramers_v"),
    )


# ---------------------------------------------------------------------------------------------
# Rows


def profile_missing_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts per combination of null columns (schema order; empty when nothing is null)."""
    parts = []
    for name, df in tables.items():
        pattern = F.filter(F.array(*[F.when(_c(c).isNull(), F.lit(c)) for c in df.columns]), lambda x: x.isNotNull()) \
            if df.columns else F.array().cast("array<string>")
        parts.append(df.select(F.lit(name).alias("table_name"), pattern.cast("array<string>").alias("null_columns")))
    return _union(parts).groupBy("table_name", "null_columns").agg(F.count(F.lit(1)).alias("row_count"))


def profile_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fully repeated rows per table: rows, distinct rows, rows occurring more than once, extra copies
    and the most copies of one row (nulls equal nulls)."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        s = groups.agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).alias("duplicated_values"), F.max("_n").alias("max_copies"))
        parts.append(s.select(
            F.lit(name).alias("table_name"), F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            F.col("distinct_rows").cast("long"), F.col("duplicated_values").cast("long"),
            (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("extra_copies"),
            F.coalesce(F.col("max_copies"), F.lit(0)).cast("long").alias("max_copies"),
        ))
    return _union(parts)


# ---------------------------------------------------------------------------------------------
# Alerts

MISSING_ALERT, ZEROS_ALERT, SKEW_ALERT, CORRELATION_ALERT = 0.01, 0.01, 20, 0.5


def column_alerts(text: Column) -> Column:
    """The alerts (alert, value) that a column raises by itself, from its cardinality, zeros and skewness.

    `text` tells whether it holds text.
    """
    distinct, zeros = F.col("distinct_count"), F.col("zeros") / F.col("row_count")
    alert = lambda name, value, when: F.when(when, F.struct(F.lit(name).alias("alert"), value.cast("double").alias("value")))
    return F.array_compact(F.array(
        alert("constant", distinct, distinct == 1),
        alert("unique", distinct, (distinct > 0) & (distinct == F.col("row_count") - F.col("null_count"))),
        alert("missing", F.col("missing_share"), F.col("missing_share") > MISSING_ALERT),
        alert("zeros", zeros, zeros > ZEROS_ALERT),
        alert("skewed", F.col("skewness"), F.abs("skewness") > SKEW_ALERT),
        alert("high_cardinality", distinct, text & (distinct > CATEGORICAL_MAX_DISTINCT)),
    ))


def profile_alerts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column and alert that applies, with the figure that raised it.

    constant, unique, missing, zeros, skewed and high_cardinality concern the column alone. For
    high_correlation, `related` names all columns of the table that reach CORRELATION_ALERT with this one,
    by rank correlation or Cramér's V, in schema order.
    """
    keys = ["table_name", "column_name"]
    columns = _columns_frame(tables)
    numbers = profile_numeric(tables).select(*keys, "zeros", "skewness")
    # A few figures a column, for which every value is counted; counted once for the alerts and the kinds.
    cardinality = stored(profile_cardinality(tables), "cardinality")
    categorical = {}
    for r in profile_types(tables, cardinality).where(F.col("kind").isin("categorical", "boolean")).collect():
        categorical.setdefault(r.table_name, []).append(r.column_name)
    own = columns.join(cardinality, keys).join(numbers, keys, "left")
    own = own.select(*keys, F.inline(column_alerts(F.col("type") == "string"))).withColumn("related", F.lit(None).cast("array<string>"))
    pairs = profile_correlations(tables).select("table_name", "column_a", "column_b", F.abs("spearman").alias("v")).union(
        profile_cramers_v(tables, categorical).select("table_name", "column_a", "column_b", "cramers_v"))
    pairs = pairs.where(F.col("v") >= CORRELATION_ALERT)
    pairs = pairs.union(pairs.select("table_name", "column_b", "column_a", "v")).toDF(*keys, "other", "value")
    place = columns.select("table_name", F.col("column_name").alias("other"), "position")
    related = F.transform(F.array_sort(F.collect_set(F.struct("position", "other"))), lambda x: x["other"])
    linked = pairs.join(place, ["table_name", "other"]).groupBy(*keys).agg(F.max("value").alias("value"), related.alias("related"))
    return own.unionByName(linked.withColumn("alert", F.lit("high_correlation"))).select(*keys, "alert", "value", "related")
