"""Profiling jobs over the hospital tables (the clinical tables and the run log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import profile as P
from custodia.plans.hospital import ALL_TABLES
from custodia.sources.tables import open_parquet, read_parquet_tables, stored

# Tables whose date-like columns the date profile covers.
DATETIME_TABLES = ("doctors", "rooms", "patients", "admissions", "appointments", "run_events")


def all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_parquet_tables(spark, folder, ALL_TABLES)


def table_shape(spark, folder):
    return P.table_shape(all_tables(spark, folder))


def null_counts(spark, folder):
    return P.null_counts(all_tables(spark, folder))


def numeric_summary(spark, folder):
    return P.numeric_summary(all_tables(spark, folder))


def column_completeness(spark, folder):
    return P.column_completeness(all_tables(spark, folder))


def metadata_catalog(spark, folder):
    return P.metadata_catalog(all_tables(spark, folder))


def preview_patients(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first five patient rows."""
    return P.preview(open_parquet(spark, f"{folder.rstrip('/')}/patients.parquet"), n)


def profile_types(spark, folder):
    return P.profile_types(all_tables(spark, folder))


def profile_cardinality(spark, folder):
    return P.profile_cardinality(all_tables(spark, folder))


def approx_profile_cardinality(spark, folder):
    return P.approx_profile_cardinality(all_tables(spark, folder))


def profile_alerts(spark, folder):
    return P.profile_alerts(all_tables(spark, folder))


def profile_extreme_values(spark, folder):
    return P.profile_extreme_values(all_tables(spark, folder))


def profile_pair_bins(spark, folder):
    return P.profile_pair_bins(all_tables(spark, folder))


def profile_numeric(spark, folder):
    return P.profile_numeric(all_tables(spark, folder))


def profile_quantiles(spark, folder):
    return P.profile_quantiles(all_tables(spark, folder))


def approx_profile_quantiles(spark, folder):
    return P.approx_profile_quantiles(all_tables(spark, folder))


def profile_histogram(spark, folder):
    return P.profile_histogram(all_tables(spark, folder))


def profile_top_values(spark, folder):
    return P.profile_top_values(all_tables(spark, folder))


def profile_text(spark, folder):
    return P.profile_text(all_tables(spark, folder))


def profile_datetime(spark, folder):
    return P.profile_datetime(read_parquet_tables(spark, folder, DATETIME_TABLES))


def profile_correlations(spark, folder):
    return P.profile_correlations(all_tables(spark, folder))


def profile_cramers_v(spark, folder):
    return P.profile_cramers_v(all_tables(spark, folder))


def profile_missing_patterns(spark, folder):
    return P.profile_missing_patterns(all_tables(spark, folder))


def profile_duplicate_rows(spark, folder):
    return P.profile_duplicate_rows(all_tables(spark, folder))


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The full profile, one row per column: kind, cardinality, moments, quantiles, histogram, top values,
    text and date figures, correlations and alerts.

    Alerts follow the limits of `profile_alerts`, but high_correlation goes by Pearson's coefficient here, which needs
    no ranks; `empty` marks a column without values.

    What concerns a whole table (which columns are null together, how many rows are copies) stands in each
    of its rows.
    """
    tables = all_tables(spark, folder)
    keys = ["table_name", "column_name"]
    card = stored(P.profile_cardinality(tables), "cardinality")
    kinds = stored(P.profile_types(tables, distinct=card), "kinds")
    dated = {name: [] for name in tables}
    for r in kinds.where("kind = 'datetime'").collect():  # one row per column
        dated[r.table_name].append(r.column_name)
    listed = lambda rows, name, by, *columns: rows.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias(name))
    histogram = listed(P.profile_histogram(tables), "histogram", keys, "bin", "lower", "upper", "count")
    top = listed(P.profile_top_values(tables), "top_values", keys, "rank", "value", "count")
    dates = P.profile_datetime(tables, dated).select(*keys, "min_ts", "max_ts", "distinct_days")
    patterns = listed(P.profile_missing_patterns(tables), "missing_patterns", keys[:1], "null_columns", "row_count")
    copies = P.profile_duplicate_rows(tables).select("table_name", "extra_copies")
    card = card.drop("distinct_count")
    num = P.profile_numeric(tables).select(*keys, "mean", "stddev", "skewness", "kurtosis", "zeros")
    quant = P.approx_profile_quantiles(tables).select(*keys, "min", "p25", "p50", "p75", "max")
    text = P.profile_text(tables).select(*keys, "mean_length", "max_length", "words")
    corr = stored(P.profile_correlations(tables, spearman=False), "correlations").where("pearson is not null")
    turned = corr.select("table_name", F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "pearson")
    related = corr.select(*turned.columns).union(turned).withColumnsRenamed({"column_a": "column_name", "column_b": "other"})
    related = listed(related, "correlations", keys, "other", "pearson")
    strong = corr.where(F.abs("pearson") >= P.CORRELATION_ALERT)
    correlated = strong.select("table_name", F.col("column_a").alias("column_name")).unionByName(
        strong.select("table_name", F.col("column_b").alias("column_name"))).distinct().withColumn("_corr", F.lit(True))
    j = (kinds.join(card, keys, "left").join(num, keys, "left").join(quant, keys, "left")
         .join(text, keys, "left").join(correlated, keys, "left").join(histogram, keys, "left").join(top, keys, "left")
         .join(dates, keys, "left").join(related, keys, "left").join(patterns, "table_name", "left")
         .join(copies, "table_name", "left"))
    # Only text columns have text figures.
    own = F.transform(P.column_alerts(F.col("words").isNotNull()), lambda a: a["alert"])
    table_wide = F.array_compact(F.array(F.when(F.col("kind") == "empty", "empty"), F.when(F.col("_corr"), "high_correlation")))
    alerts = F.concat(own, table_wide)
    return j.select(*keys, "kind", "row_count", "null_count", "distinct_count", "distinct_share", "unique_count",
                    "missing_share", "mean", "stddev", "skewness", "kurtosis", "zeros", "min", "p25", "p50", "p75",
                    "max", "mean_length", "max_length", "words", "min_ts", "max_ts", "distinct_days", "histogram", "top_values",
                    "correlations", "missing_patterns", "extra_copies", alerts.alias("alerts"))


# Independent DuckDB statements of the profiles, used as expected results in tests. CELLS is every
# cell of the twelve tables as text, NUMBERS every value of their numeric columns as double.
CELLS = """cells AS (
  SELECT 'departments' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM departments) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'doctors' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM doctors) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'nurses' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM nurses) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'rooms' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM rooms) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'beds' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM beds) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'equipment' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM equipment) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'patients' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM patients) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'admissions' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM admissions) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'appointments' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM appointments) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'medical_history' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM medical_history) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'notifications' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM notifications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'run_events' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM run_events) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)"""
NUMBERS = """numbers AS (
  SELECT 'departments' AS table_name, column_name, x FROM (SELECT department_id::DOUBLE AS department_id, floor_number::DOUBLE AS floor_number, budget::DOUBLE AS budget FROM departments) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'doctors' AS table_name, column_name, x FROM (SELECT doctor_id::DOUBLE AS doctor_id, salary::DOUBLE AS salary, department_id::DOUBLE AS department_id FROM doctors) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'nurses' AS table_name, column_name, x FROM (SELECT nurse_id::DOUBLE AS nurse_id, department_id::DOUBLE AS department_id FROM nurses) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'rooms' AS table_name, column_name, x FROM (SELECT room_id::DOUBLE AS room_id, room_number::DOUBLE AS room_number, capacity::DOUBLE AS capacity, floor::DOUBLE AS floor, department_id::DOUBLE AS department_id FROM rooms) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'beds' AS table_name, column_name, x FROM (SELECT bed_id::DOUBLE AS bed_id, room_id::DOUBLE AS room_id FROM beds) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'equipment' AS table_name, column_name, x FROM (SELECT equipment_id::DOUBLE AS equipment_id, department_id::DOUBLE AS department_id FROM equipment) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'patients' AS table_name, column_name, x FROM (SELECT patient_id::DOUBLE AS patient_id, department_id::DOUBLE AS department_id FROM patients) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'admissions' AS table_name, column_name, x FROM (SELECT admission_id::DOUBLE AS admission_id, total_cost::DOUBLE AS total_cost, patient_id::DOUBLE AS patient_id, room_id::DOUBLE AS room_id, bed_id::DOUBLE AS bed_id FROM admissions) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'appointments' AS table_name, column_name, x FROM (SELECT appointment_id::DOUBLE AS appointment_id, patient_id::DOUBLE AS patient_id, doctor_id::DOUBLE AS doctor_id FROM appointments) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'medical_history' AS table_name, column_name, x FROM (SELECT history_id::DOUBLE AS history_id, patient_id::DOUBLE AS patient_id, appointment_id::DOUBLE AS appointment_id FROM medical_history) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'notifications' AS table_name, column_name, x FROM (SELECT notification_id::DOUBLE AS notification_id, appointment_id::DOUBLE AS appointment_id FROM notifications) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'run_events' AS table_name, column_name, x FROM (SELECT id::DOUBLE AS id, duration_seconds::DOUBLE AS duration_seconds FROM run_events) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)"""
NULL_COUNTS_SQL = "WITH " + CELLS + """
SELECT table_name, column_name, count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_count FROM cells GROUP BY ALL"""
NUMERIC_SUMMARY_SQL = "WITH " + NUMBERS + """
SELECT table_name, column_name, avg(x) AS mean, min(x) AS min, max(x) AS max FROM numbers GROUP BY ALL"""
PROFILE_CARDINALITY_SQL = "WITH " + CELLS + """,
vc AS (SELECT table_name, column_name, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
d AS (SELECT table_name, column_name, count(*) AS distinct_count, count(*) FILTER (WHERE n = 1) AS unique_count
      FROM vc GROUP BY ALL),
c AS (SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (WHERE v IS NULL) AS null_count
      FROM cells GROUP BY ALL)
SELECT c.table_name, c.column_name, row_count::BIGINT AS row_count, null_count::BIGINT AS null_count,
  coalesce(distinct_count, 0)::BIGINT AS distinct_count,
  CASE WHEN row_count - null_count > 0 THEN coalesce(distinct_count, 0) / (row_count - null_count) END AS distinct_share,
  coalesce(unique_count, 0)::BIGINT AS unique_count,
  CASE WHEN row_count > 0 THEN null_count / row_count ELSE 0.0 END AS missing_share
FROM c LEFT JOIN d USING (table_name, column_name)"""
PROFILE_NUMERIC_SQL = "WITH " + NUMBERS + """,
m AS (SELECT table_name, column_name, avg(x) AS mu FROM numbers GROUP BY ALL),
s AS (SELECT n.table_name, n.column_name, count(x) AS n, sum(x) AS sum, avg(x) AS mean, var_samp(x) AS variance,
        stddev_samp(x) AS stddev, avg((x - mu) ^ 2) AS m2, avg((x - mu) ^ 3) AS m3, avg((x - mu) ^ 4) AS m4,
        count(*) FILTER (WHERE x = 0) AS zeros, count(*) FILTER (WHERE x < 0) AS negatives,
        count(*) FILTER (WHERE isinf(x)) AS infinities
      FROM numbers n JOIN m USING (table_name, column_name) GROUP BY ALL)
SELECT table_name, column_name, n::BIGINT AS n, sum, mean, variance, stddev,
  CASE WHEN mean <> 0 AND stddev IS NOT NULL THEN stddev / mean END AS cv,
  CASE WHEN n > 0 AND m2 > 0 THEN m3 / m2 ^ 1.5 END AS skewness,
  CASE WHEN n > 0 AND m2 > 0 THEN m4 / m2 ^ 2 - 3 END AS kurtosis,
  zeros::BIGINT AS zeros, negatives::BIGINT AS negatives, infinities::BIGINT AS infinities
FROM s"""
PROFILE_QUANTILES_SQL = "WITH " + NUMBERS + """,
q AS (SELECT table_name, column_name,
        quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) - min(x) AS range
      FROM numbers GROUP BY ALL),
mad AS (SELECT n.table_name, n.column_name, quantile_cont(abs(x - p50), 0.5) AS mad
        FROM numbers n JOIN q USING (table_name, column_name) GROUP BY ALL)
SELECT table_name, column_name, p05, p25, p50, p75, p95, range, p75 - p25 AS iqr, mad
FROM q LEFT JOIN mad USING (table_name, column_name)"""
PROFILE_DUPLICATE_ROWS_SQL = """WITH g AS (
  SELECT 'departments' AS table_name, n FROM (SELECT *, count(*) AS n FROM departments GROUP BY ALL)
  UNION ALL
  SELECT 'doctors' AS table_name, n FROM (SELECT *, count(*) AS n FROM doctors GROUP BY ALL)
  UNION ALL
  SELECT 'nurses' AS table_name, n FROM (SELECT *, count(*) AS n FROM nurses GROUP BY ALL)
  UNION ALL
  SELECT 'rooms' AS table_name, n FROM (SELECT *, count(*) AS n FROM rooms GROUP BY ALL)
  UNION ALL
  SELECT 'beds' AS table_name, n FROM (SELECT *, count(*) AS n FROM beds GROUP BY ALL)
  UNION ALL
  SELECT 'equipment' AS table_name, n FROM (SELECT *, count(*) AS n FROM equipment GROUP BY ALL)
  UNION ALL
  SELECT 'patients' AS table_name, n FROM (SELECT *, count(*) AS n FROM patients GROUP BY ALL)
  UNION ALL
  SELECT 'admissions' AS table_name, n FROM (SELECT *, count(*) AS n FROM admissions GROUP BY ALL)
  UNION ALL
  SELECT 'appointments' AS table_name, n FROM (SELECT *, count(*) AS n FROM appointments GROUP BY ALL)
  UNION ALL
  SELECT 'medical_history' AS table_name, n FROM (SELECT *, count(*) AS n FROM medical_history GROUP BY ALL)
  UNION ALL
  SELECT 'notifications' AS table_name, n FROM (SELECT *, count(*) AS n FROM notifications GROUP BY ALL)
  UNION ALL
  SELECT 'run_events' AS table_name, n FROM (SELECT *, count(*) AS n FROM run_events GROUP BY ALL)
)
SELECT table_name, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
  count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_values, (sum(n) - count(*))::BIGINT AS extra_copies,
  max(n)::BIGINT AS max_copies
FROM g GROUP BY table_name"""
