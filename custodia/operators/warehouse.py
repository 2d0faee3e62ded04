"""Warehouse operators: conform to a typed schema, slowly changing dimensions, surrogate keys
and key lookups.

Dimensions are plain DataFrames with a surrogate key, business key columns, attributes and
the validity columns `start_date`, `end_date` (null while open), `is_current` and
`is_inferred`. Every change is expressed as joins and projections that produce a new
snapshot; nothing is updated row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions.datetime import parse_utc_text
from custodia.operators.ordering import number_rows
from custodia.sources.tables import stored

VALIDITY = ["start_date", "end_date", "is_current", "is_inferred"]


# ---------------------------------------------------------------------------------------------
# Conform


@dataclass(frozen=True)
class Target:
    """One staging column: its source column, target name and conversion.

    `kind` is 'keep' (unchanged), 'cast' (to `type` with a checked cast), 'timestamp' (UTC
    date-time text) or 'text' (plain decimal text of a number).
    """

    source: str
    name: str
    kind: str = "keep"
    type: str | None = None
    max_length: int | None = None


def _convert(t: Target) -> Column:
    src = F.col(f"`{t.source}`")
    if t.kind == "keep":
        return src
    if t.kind == "cast":
        return F.expr(f"try_cast(`{t.source}` AS {t.type})")
    if t.kind == "timestamp":
        return parse_utc_text(src.cast("string"))
    if t.kind == "text":
        return src.cast("string")
    raise ValueError(f"unknown conversion {t.kind!r}")


def conform_rows(df: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Every row once: `row`, converted to the target schema, or `rejected`, as source text with `reject_reason`.

    Store this table before both kinds of rows are written, so that each value is converted once; `split_rows` parts them.
    """
    converted, failed = _conversions(targets)
    source = [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]
    reason = F.concat(F.lit("conversion failed: "), F.array_join("_failed", ", ")).alias("reject_reason")
    judged = df.select("*", failed.alias("_failed"))
    good = F.size("_failed") == 0
    return judged.select(F.when(good, F.struct(*converted)).alias("row"), F.when(~good, F.struct(*source, reason)).alias("rejected"))


def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The converted and the rejected rows of `conform_rows`."""
    return rows.where("row is not null").select("row.*"), rows.where("rejected is not null").select("rejected.*")


def _conversions(targets: Sequence[Target]) -> tuple[list[Column], Column]:
    """The converted columns, and the names of the source columns that do not convert or are too long."""
    converted = []
    problems = []
    for t in targets:
        value = _convert(t)
        bad = F.col(f"`{t.source}`").isNotNull() & value.isNull()
        if t.max_length is not None:
            bad = bad | (F.length(value.cast("string")) > t.max_length)
        converted.append(value.alias(t.name))
        problems.append(F.when(bad, F.lit(t.source)))
    return converted, F.filter(F.array(*problems), lambda x: x.isNotNull())


def conform(df: DataFrame, targets: Sequence[Target], on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """Select, rename and convert to the target schema.

    A non-null value that does not convert (or exceeds `max_length`) is an error. With
    `on_error='reject'` the row goes to the second output with the failing columns named in
    `reject_reason`; 'null' keeps the row with a null value; 'fail' stops the load when the
    output is written. Returns (rows, rejected rows).
    """
    if on_error == "reject":
        return split_rows(conform_rows(df, targets))
    converted, reasons = _conversions(targets)
    staged = df.select(*converted, reasons.alias("_failed"))
    names = [t.name for t in targets]
    if on_error == "null":
        return staged.select(*names), staged.limit(0).select(*names)
    if on_error == "fail":
        guard = F.when(F.size("_failed") > 0, F.raise_error(F.concat(
            F.lit("conversion failed: "), F.array_join("_failed", ", ")))).otherwise(F.col(f"`{names[0]}`"))
        out = staged.select(guard.cast(staged.schema[names[0]].dataType).alias(names[0]), *names[1:])
        return out, staged.limit(0).select(*names)
    raise ValueError("on_error must be 'reject', 'null' or 'fail'")


# ---------------------------------------------------------------------------------------------
# Slowly changing dimensions


@dataclass(frozen=True)
class DimensionSpec:
    """Column roles of a dimension: surrogate key, business key, type-1, type-2 and fixed
    attributes, and attributes carried without comparison."""

    key: str
    business_key: tuple[str, ...]
    type1: tuple[str, ...] = ()
    type2: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    other: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        seen, out = set(), []
        for c in self.fixed + self.type1 + self.type2 + self.other:
            if c not in seen:
                seen.add(c)
                out.append(c)
        return tuple(out)

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.business_key, *self.attributes, *VALIDITY]


def _differs(columns: Sequence[str], new: str = "n", cur: str = "c") -> Column:
    if not columns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [~F.col(f"{new}.{c}").eqNullSafe(F.col(f"{cur}.{c}")) for c in columns])


def one_per_key(incoming: DataFrame, spec: DimensionSpec, order_by: Sequence[str] | str | None = None) -> DataFrame:
    """The batch reduced to one row per business key.

    Exact repeated rows collapse. Different rows for one key keep the last by `order_by`, or the
    greatest row with `order_by='greatest'` (a fixed choice for sources that do not order
    versions); without an ordering they stop the load, because no rule says which version wins.
    """
    cols = [*spec.business_key, *spec.attributes]
    rows = incoming.select(*cols).dropDuplicates()
    if order_by == "greatest":
        last = rows.groupBy(*spec.business_key).agg(F.max(F.struct(*spec.attributes)).alias("_v"))
        return last.select(*spec.business_key, *[F.col(f"_v.{c}").alias(c) for c in spec.attributes])
    if order_by:
        last = rows.groupBy(*spec.business_key).agg(
            F.max_by(F.struct(*spec.attributes), F.struct(*order_by)).alias("_v"))
        return last.select(*spec.business_key, *[F.col(f"_v.{c}").alias(c) for c in spec.attributes])
    counts = rows.groupBy(*spec.business_key).agg(F.count(F.lit(1)).alias("_n"))
    checked = rows.join(counts, list(spec.business_key)).where(
        F.when(F.col("_n") > 1, F.raise_error(F.lit("a batch holds different rows for one business key")))
        .otherwise(F.lit(True)))
    return checked.select(*cols)


def scd_classify(incoming: DataFrame, dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming rows with `change`: new, inferred, fixed, type2, type1 or unchanged (first that holds).

    Comparison is null-safe against the current version of the business key; the current
    version's key is kept as `current_key`.
    """
    current = dimension.where(F.col("end_date").isNull())
    n, c = incoming.alias("n"), current.alias("c")
    cond = [F.col(f"n.{k}") == F.col(f"c.{k}") for k in spec.business_key]
    j = n.join(c, cond, "left")
    change = (
        F.when(F.col(f"c.{spec.key}").isNull(), "new")
        .when(F.col("c.is_inferred"), "inferred")
        .when(_differs(spec.fixed), "fixed")
        .when(_differs(spec.type2), "type2")
        .when(_differs(spec.type1), "type1")
        .otherwise("unchanged")
    )
    return j.select(*[F.col(f"n.{x}").alias(x) for x in incoming.columns],
                    F.col(f"c.{spec.key}").alias("current_key"), change.alias("change"))


def stamp_validity(df: DataFrame, load_ts: datetime) -> DataFrame:
    """Add start_date = the load's start time and an open end_date to every row."""
    return df.select("*", F.lit(load_ts).cast("timestamp").alias("start_date"),
                     F.lit(None).cast("timestamp").alias("end_date"))


def assign_surrogate_keys(rows: DataFrame, order: Sequence[str], key: str, after: int = 0) -> DataFrame:
    """Keys after+1 .. after+n following `order` (a total order over the rows), computed
    without a single-task window; the result does not depend on how the input is split."""
    return number_rows(rows, order, name=key, start=after)


def max_key(dimension: DataFrame, key: str) -> int:
    """Largest surrogate key of a dimension (0 when empty); one value reaches the driver."""
    return dimension.agg(F.max(key)).first()[0] or 0


def inserted_rows(classified: DataFrame, spec: DimensionSpec, load_ts: datetime) -> DataFrame:
    """New members and new versions of type-2 changes, with all incoming values (bag union)."""
    cols = [*spec.business_key, *spec.attributes]
    new = classified.where(F.col("change") == "new").select(*cols)
    versions = classified.where(F.col("change") == "type2").select(*cols)
    return stamp_validity(new.unionByName(versions), load_ts).drop("end_date")


def type1_updates(classified: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current key, business key and new type-1 values of members whose change is type1."""
    return classified.where(F.col("change") == "type1").select(
        F.col("current_key").alias(spec.key), *spec.business_key, *spec.type1)


def fixed_changes(classified: DataFrame, dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Incoming rows that try to change a fixed attribute, with the current values beside them."""
    cur = dimension.where(F.col("end_date").isNull()).select(
        F.col(spec.key).alias("current_key"), *[F.col(a).alias(f"current_{a}") for a in spec.fixed])
    rows = classified.where(F.col("change") == "fixed")
    return rows.join(cur, "current_key").select(
        *spec.business_key, *[F.col(a).alias(f"incoming_{a}") for a in spec.fixed],
        *[f"current_{a}" for a in spec.fixed])


def apply_changes(
    dimension: DataFrame,
    incoming: DataFrame,
    spec: DimensionSpec,
    load_ts: datetime,
    order_by: Sequence[str] | str | None = None,
) -> DataFrame:
    """The dimension after one batch (all versions).

    new: inserted; inferred: placeholder filled in place and flag cleared; fixed: ignored;
    type2: current version closed at `load_ts` and a new version with all incoming values;
    type1: type-1 attributes overwritten on the current version; unchanged: nothing. Inserted
    rows take keys after the largest existing key in business-key order. Members absent from
    the batch stay as they are, so a replayed batch changes nothing: `dimension` itself is returned then.
    """
    batch = one_per_key(incoming, spec, order_by)
    classified = scd_classify(batch, dimension, spec).where("change not in ('unchanged', 'fixed')")
    # The comparison is made once; what it found is read for updates and for inserts.
    classified = stored(classified, "changes")
    if classified.isEmpty():
        return dimension
    ts = F.lit(load_ts).cast("timestamp")
    history = dimension.where(F.col("end_date").isNotNull()).select(*spec.columns)
    current = dimension.where(F.col("end_date").isNull())
    changes = classified.where(F.col("change") != "new").select(
        F.col("current_key").alias("_k"), F.col("change").alias("_change"),
        *[F.col(a).alias(f"_new_{a}") for a in spec.attributes])
    j = current.join(changes, current[spec.key] == changes["_k"], "left")
    chg = F.col("_change")

    def attr(a: str) -> Column:
        fill = (chg == "inferred") | ((chg == "type1") & F.lit(a in spec.type1))
        return F.when(fill, F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)

    closing = chg == "type2"
    updated = j.select(
        F.col(spec.key), *spec.business_key, *[attr(a) for a in spec.attributes],
        F.col("start_date"),
        F.when(closing, ts).otherwise(F.col("end_date")).alias("end_date"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.when(chg == "inferred", F.lit(False)).otherwise(F.col("is_inferred")).alias("is_inferred"),
    )
    inserts = inserted_rows(classified, spec, load_ts)
    keyed = assign_surrogate_keys(inserts, list(spec.business_key), spec.key, max_key(dimension, spec.key))
    new_rows = keyed.select(
        spec.key, *spec.business_key, *spec.attributes, "start_date",
        F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current"),
        F.lit(False).alias("is_inferred"))
    return history.unionByName(updated).unionByName(new_rows)


def add_inferred_members(dimension: DataFrame, keys: DataFrame, spec: DimensionSpec, load_ts: datetime) -> DataFrame:
    """Placeholder members (attributes null, is_inferred true) for business keys the dimension lacks."""
    missing = keys.select(*spec.business_key).dropDuplicates().join(
        dimension.select(*spec.business_key), list(spec.business_key), "left_anti")
    keyed = assign_surrogate_keys(missing, list(spec.business_key), spec.key, max_key(dimension, spec.key))
    schema = {f.name: f.dataType for f in dimension.schema.fields}
    placeholders = keyed.select(
        spec.key, *spec.business_key, *[F.lit(None).cast(schema[a]).alias(a) for a in spec.attributes],
        F.lit(load_ts).cast("timestamp").alias("start_date"), F.lit(None).cast("timestamp").alias("end_date"),
        F.lit(True).alias("is_current"), F.lit(True).alias("is_inferred"))
    return dimension.unionByName(placeholders)


def empty_dimension(spark, spec: DimensionSpec, attribute_types: Mapping[str, str]) -> DataFrame:
    """A dimension with no rows; `attribute_types` gives the SQL type of business key and attributes."""
    cols = [f"{spec.key} bigint"] + [f"{c} {attribute_types[c]}" for c in (*spec.business_key, *spec.attributes)]
    cols += ["start_date timestamp", "end_date timestamp", "is_current boolean", "is_inferred boolean"]
    return spark.createDataFrame([], ", ".join(cols))


def initial_load(rows: DataFrame, spec: DimensionSpec, load_ts: datetime, after: int = 0,
                 inferred_keys: DataFrame | None = None) -> DataFrame:
    """A first load: every row a current member; `inferred_keys` (business keys only) become
    placeholder members with null attributes. All take keys after+1.. in business-key order."""
    real = rows.select(*spec.business_key, *spec.attributes, F.lit(False).alias("is_inferred"))
    if inferred_keys is not None:
        types = {f.name: f.dataType for f in rows.schema.fields}
        holders = inferred_keys.select(*spec.business_key).dropDuplicates().join(
            rows.select(*spec.business_key), list(spec.business_key), "left_anti").select(
            *spec.business_key, *[F.lit(None).cast(types[a]).alias(a) for a in spec.attributes],
            F.lit(True).alias("is_inferred"))
        real = real.unionByName(holders)
    keyed = assign_surrogate_keys(real, list(spec.business_key), spec.key, after)
    return keyed.select(
        spec.key, *spec.business_key, *spec.attributes, F.lit(load_ts).cast("timestamp").alias("start_date"),
        F.lit(None).cast("timestamp").alias("end_date"), F.lit(True).alias("is_current"), "is_inferred")


# ---------------------------------------------------------------------------------------------
# Lookups


def lookup_key(
    facts: DataFrame,
    dimension: DataFrame,
    on: Mapping[str, str],
    key: str,
    as_name: str | None = None,
    reason: str | None = None,
    on_missing: str = "reject",
) -> tuple[DataFrame, DataFrame]:
    """Add a dimension's surrogate key to fact rows by business key, without multiplying rows.

    `on` maps fact columns to dimension columns (part of the grain is allowed). The dimension
    is first reduced to one key per business value, preferring the current version, then the
    smallest key. Rows with no match (nulls included) go to the second output with a
    `reject_reason` (`on_missing='reject'`), keep a null key (`'null'`), or stop the load when
    the output is written (`'fail'`). Returns (matched rows, rejected rows).
    """
    as_name = as_name or key
    dim_cols = list(on.values())
    current_first = F.struct(
        (~F.coalesce(F.col("is_current"), F.lit(True))).alias("_stale") if "is_current" in dimension.columns
        else F.lit(False).alias("_stale"),
        F.col(key).alias("_k"))
    best = dimension.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in dim_cols])).groupBy(
        *[F.col(c).alias(f"_d_{c}") for c in dim_cols]).agg(F.min(current_first)["_k"].alias(as_name))
    cond = reduce(lambda a, b: a & b, [facts[f] == best[f"_d_{d}"] for f, d in on.items()])
    j = facts.join(best, cond, "left")
    out_cols = [facts[c] for c in facts.columns]
    why = reason or f"no {as_name} for {', '.join(on)}"
    rejected = j.where(F.col(as_name).isNull()).select(*out_cols, F.lit(why).alias("reject_reason"))
    if on_missing == "null":
        return j.select(*out_cols, F.col(as_name)), rejected.limit(0)
    if on_missing == "fail":
        guarded = F.when(F.col(as_name).isNull(), F.raise_error(F.lit(why))).otherwise(F.col(as_name))
        return j.select(*out_cols, guarded.cast(best.schema[as_name].dataType).alias(as_name)), rejected.limit(0)
    if on_missing != "reject":
        raise ValueError("on_missing must be 'reject', 'null' or 'fail'")
    matched = j.where(F.col(as_name).isNotNull()).select(*out_cols, F.col(as_name))
    return matched, rejected
