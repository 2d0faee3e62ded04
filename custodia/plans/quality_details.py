"""What lies behind a quality report: its trend over all runs, the faulty values, and further dimensions."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions.datetime import parse_utc_text, utc_date
from custodia.functions.numbers import ratio, ratio_half_up
from custodia.functions.text import as_text
from custodia.operators import quality as Q
from custodia.operators import report as R
from custodia.operators.dependencies import foreign_key_candidates
from custodia.operators.trusted import trusted_zone
from custodia.plans.hospital import HOSPITAL_RULES
from custodia.plans.quality import clinical_tables, hospital_checks
from custodia.sources.tables import open_parquet, zone

APPOINTMENT_STATUSES = ("Completed", "No-Show", "Cancelled", "Scheduled")
# Appointments before this day should have taken place.
OVERDUE_BEFORE = date(2026, 12, 1)
MOST_INVALID = 0.05


def error_rate_trend(results: DataFrame) -> DataFrame:
    """Every stored result with its place in the series of its check and the change since the last measured run.

    Exact repeats count once. Skipped results keep their place but measure nothing.
    """
    series = Window.partitionBy("table", "metric").orderBy("run_ts", "run_id", "result_id")
    measured = F.when(F.col("status") != Q.SKIPPED, F.col("error_rate"))
    earlier = F.last(measured, ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    change = F.col("change")
    return results.distinct().select(
        "result_id", "table", "metric", F.row_number().over(series).cast("long").alias("run_number"),
        "run_id", "run_ts", "error_rate", "status", (measured - earlier).alias("change"),
    ).withColumn("trend", F.when(change > 0, "worse").when(change < 0, "better").when(change == 0, "same"))


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The trend of every check through all stored quality runs."""
    return error_rate_trend(open_parquet(spark, f"{folder.rstrip('/')}/quality_history.parquet"))


QUALITY_TREND_SQL = """WITH h AS (SELECT DISTINCT result_id, "table", metric, run_id, timezone('UTC', run_ts) AS run_ts, error_rate, status
  FROM quality_history),
s AS (SELECT *, row_number() OVER w AS run_number,
    last_value(CASE WHEN status <> 'SKIPPED' THEN error_rate END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM h WINDOW w AS (PARTITION BY "table", metric ORDER BY run_ts, run_id, result_id)),
c AS (SELECT *, CASE WHEN status <> 'SKIPPED' THEN error_rate - earlier END AS change FROM s)
SELECT result_id, "table", metric, run_number, run_id, run_ts, error_rate, status, change,
  CASE WHEN change > 0 THEN 'worse' WHEN change < 0 THEN 'better' WHEN change = 0 THEN 'same' END AS trend FROM c"""


def _values_without_parent(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """(value, row_count) of the child's values that no parent key equals as text; null equals none.

    Both sides are counted in one grouping, so that a task holds one hash table and sorts nothing.
    """
    types = child.schema[column].dataType, parent.schema[parent_key].dataType
    # Whole numbers are equal if their texts are, and take less memory.
    key = (lambda c, _: c.cast("long")) if all(isinstance(t, T.IntegralType) for t in types) else as_text
    rows = child.select(key(F.col(f"`{column}`"), types[0]).alias("value"), F.lit(1).alias("n"))
    rows = rows.union(parent.select(key(F.col(f"`{parent_key}`"), types[1]).alias("value"), F.lit(0).alias("n")))
    counts = rows.groupBy("value").agg(F.sum("n").alias("row_count"), F.count_if(F.col("n") == 0).alias("parents"))
    return counts.where("row_count > 0 and (parents = 0 or value is null)").select(F.col("value").cast("string").alias("value"), "row_count")


def trace_quality_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The values behind the errors of all checks: repeated keys, references without parent, columns with nulls.

    Returns table, metric, value (as text; null is a value of its own) and row_count.
    """
    tables, parts = clinical_tables(spark, folder), []

    def add(rows: DataFrame, table: str, metric: str) -> None:
        parts.append(rows.select(F.lit(table).alias("table"), F.lit(metric).alias("metric"), "value", "row_count"))

    for name, df in tables.items():
        text = lambda c, df=df: as_text(F.col(f"`{c}`"), df.schema[c].dataType)
        counted = lambda value, df=df: df.groupBy(value.alias("value")).agg(F.count("*").alias("row_count"))
        rule = HOSPITAL_RULES[name]
        add(counted(reduce(lambda a, b: F.concat(a, F.lit(", "), b), map(text, rule.key))).where("row_count > 1"), name, "uniqueness")
        nulls = df.agg(*(F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns))
        nulls = nulls.unpivot([], df.columns, "value", "row_count").where("row_count > 0")
        add(nulls, name, "completeness")
        for fk in rule.foreign_keys:
            add(_values_without_parent(df, fk.column, tables[fk.parent], fk.parent_key), name, f"fk_{fk.column}")
    return reduce(DataFrame.unionByName, parts)


def _rule(df: DataFrame, table: str, metric: str, dimension: str, broken: Column) -> DataFrame:
    """The check that no row of a table breaks a rule; a rule that cannot be decided is kept."""
    errors, total = F.col("errors"), F.col("total")
    return df.agg(F.count_if(broken).alias("errors"), F.count("*").alias("total")).select(
        F.lit(table).alias("table"), F.lit(metric).alias("metric"), F.lit(dimension).alias("dimension"),
        errors.alias("error_count"), "total", ratio_half_up(errors, total, 4).alias("error_rate"),
        F.when(ratio(errors, total) > MOST_INVALID, Q.FAIL).otherwise(Q.PASS).alias("status"),
    )


def six_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """All declared checks by quality dimension, with rules for validity, consistency, accuracy and timeliness.

    The result is also stored as a quality report under a run id of its own.
    """
    tables = clinical_tables(spark, folder)
    metric = F.col("metric")
    declared = hospital_checks(spark, folder).withColumn(
        "dimension", F.when(metric.isin("completeness", "uniqueness"), metric).otherwise("consistency"))
    born, status = F.col("date_of_birth"), F.col("status")
    real = born.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_timestamp(born, F.lit("yyyy-MM-dd")).isNotNull()
    moment = lambda c: parse_utc_text(F.col(c))
    beds = tables["beds"].select("bed_id", F.col("room_id").alias("bed_room"))
    stays = tables["admissions"].join(beds, "bed_id", "left")
    due = utc_date(moment("appointment_date")) < F.lit(OVERDUE_BEFORE)
    found = reduce(DataFrame.unionByName, [
        declared.select("table", "metric", "dimension", "error_count", "total", "error_rate", "status"),
        _rule(tables["patients"], "patients", "birth_date", "validity", born.isNotNull() & ~real),
        _rule(tables["appointments"], "appointments", "status", "validity", ~status.isin(*APPOINTMENT_STATUSES)),
        _rule(tables["admissions"], "admissions", "stay", "consistency", moment("discharge_date") < moment("admission_date")),
        _rule(stays, "admissions", "room", "accuracy", F.col("room_id") != F.col("bed_room")),
        _rule(tables["appointments"], "appointments", "overdue", "timeliness", (F.lower(F.trim(status)) == "scheduled") & due),
    ])
    run_id = str(uuid.uuid4())
    stored = R.write_report(found, zone(spark, "reports"), run_id, datetime.now(timezone.utc))
    return stored.join(F.broadcast(found.select("table", "metric", "dimension")), ["table", "metric"]).select(*found.columns)


def find_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that could be foreign keys of the clinical tables, and whether a quality rule declares them already."""
    keys = {t: rule.key[0] for t, rule in HOSPITAL_RULES.items()}
    found = foreign_key_candidates(clinical_tables(spark, folder), keys)
    declared = [(t, f.column, f.parent, True) for t, rule in HOSPITAL_RULES.items() for f in rule.foreign_keys]
    known = spark.createDataFrame(declared, "table_name string, column_name string, parent_table string, declared boolean")
    return found.join(F.broadcast(known), ["table_name", "column_name", "parent_table"], "left").withColumn("declared", F.coalesce("declared", F.lit(False)))


def _find_foreign_keys_sql() -> str:
    """The same question for DuckDB, which compares every column with every key."""
    cells = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, c AS column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT (v FOR c IN (*))" for t in HOSPITAL_RULES)
    keys = " UNION ".join(f"SELECT '{t}' AS parent_table, {rule.key[0]}::VARCHAR AS k FROM {t}" for t, rule in HOSPITAL_RULES.items())
    own = ", ".join(f"('{t}', '{rule.key[0]}')" for t, rule in HOSPITAL_RULES.items())
    declared = ", ".join(f"('{t}', '{f.column}', '{f.parent}')" for t, rule in HOSPITAL_RULES.items() for f in rule.foreign_keys)
    return f"""WITH cells AS ({cells}), keys AS ({keys}), sizes AS (SELECT parent_table, count(k) AS n FROM keys GROUP BY ALL),
columns AS (SELECT table_name, column_name, v, count(*) AS n FROM cells WHERE (table_name, column_name) NOT IN ({own}) GROUP BY ALL),
pairs AS (SELECT table_name, column_name, s.parent_table, any_value(s.n) AS keys, sum(c.n) AS filled_rows,
    sum(CASE WHEN k IS NULL THEN c.n ELSE 0 END) AS orphan_rows, count(k) AS covered
  FROM columns c CROSS JOIN sizes s LEFT JOIN keys ON keys.parent_table = s.parent_table AND k = v GROUP BY ALL)
SELECT table_name, column_name, parent_table, CAST(filled_rows AS BIGINT) AS filled_rows, CAST(orphan_rows AS BIGINT) AS orphan_rows,
  covered / keys AS coverage, (table_name, column_name, parent_table) IN ({declared}) AS declared
FROM pairs WHERE table_name != parent_table AND orphan_rows <= 0.05 * filled_rows"""


FIND_FOREIGN_KEYS_SQL = _find_foreign_keys_sql()


def trusted_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the clinical tables into the zone `cleaned`: trusted rows once each, the rest in quarantine.

    Returns the quarantined keys with their reason, so that owners can repair them.
    """
    return trusted_zone(clinical_tables(spark, folder), HOSPITAL_RULES, zone(spark, "cleaned"))
