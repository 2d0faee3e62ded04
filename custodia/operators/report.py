"""Quality reports: storing them per run, reading their history, and the dashboard figures.

A report is the output of `run_checks`, optionally stamped with `run_id` and `run_ts`.
Every analytic here is a small aggregate over such a report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.datetime import parse_utc_text
from custodia.functions.numbers import ratio_half_up
from custodia.operators.quality import CHECK_COLUMNS, FAIL, PASS, SKIPPED

REPORT_COLUMNS = CHECK_COLUMNS + ["run_id", "run_ts"]
# Stored reports are read with this schema, so that a run id such as 007 stays text.
REPORT_SCHEMA = (
    "table string, metric string, error_count bigint, total bigint, error_rate double, status string, "
    "run_ts timestamp, run_id string"
)
PASS_RATE_TARGET = 90.0


def stamp_report(checks: DataFrame, run_id: str, run_ts: datetime) -> DataFrame:
    """Add one run id and one run time to every check row."""
    return checks.select(*CHECK_COLUMNS, F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"))


def write_report(checks: DataFrame, path: str, run_id: str, run_ts: datetime) -> DataFrame:
    """Store the checks as run `run_id` under `path`, one partition per run.

    Only that run's partition is replaced, so other runs are kept and writing the same
    run again replaces it. Returns the stored rows of the run, read back.
    """
    stamped = stamp_report(checks, run_id, run_ts)
    (
        stamped.coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )
    return read_report_runs(checks.sparkSession, path).where(F.col("run_id") == run_id)


def read_report_runs(spark: SparkSession, path: str) -> DataFrame:
    """Reports written by `write_report` (a partitioned Parquet folder)."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


CSV_REPORT_SCHEMA = (
    "Table string, Metric string, Error_Count bigint, Total bigint, Error_Rate double, "
    "Status string, run_id string, timestamp string"
)


def read_csv_reports(spark: SparkSession, path: str) -> DataFrame:
    """Reports saved as header CSV files (flat files or folders of part files) under `path`."""
    raw = (
        spark.read.schema(CSV_REPORT_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
    layout = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)Z?\z"
    part = lambda i: F.regexp_extract("timestamp", layout, i)
    # Saved times are in UTC, with or without fractions of a second.
    precise = F.when(part(1) != "", F.concat(part(1), F.lit(" "), part(2), F.lit("Z")).try_cast("timestamp"))
    ts = F.coalesce(parse_utc_text(F.col("timestamp")), precise)
    return raw.select(
        F.col("Table").alias("table"), F.col("Metric").alias("metric"), F.col("Error_Count").alias("error_count"),
        F.col("Total").alias("total"), F.col("Error_Rate").alias("error_rate"), F.col("Status").alias("status"),
        F.col("run_id"), ts.alias("run_ts"),
    )


def read_report_history(
    spark: SparkSession, parquet_paths: Sequence[str] = (), csv_paths: Sequence[str] = ()
) -> DataFrame:
    """Every saved report, whatever its storage form, as one history table (bag union)."""
    parts = [read_report_runs(spark, p) for p in parquet_paths] + [read_csv_reports(spark, p) for p in csv_paths]
    if not parts:
        raise ValueError("no report location given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_report(history: DataFrame) -> DataFrame:
    """Rows of the newest run only: greatest run_ts, then greatest run_id.

    The newest (run_ts, run_id) is one value; it is fetched first so that the final read
    is a plain filter that prunes the other runs' partitions.
    """
    newest = history.agg(F.max(F.struct("run_ts", "run_id")).alias("m")).first()["m"]
    if newest is None:
        return history.limit(0)
    return history.where((F.col("run_id") == newest["run_id"]) & (F.col("run_ts") == F.lit(newest["run_ts"])))


def report_kpis(report: DataFrame) -> DataFrame:
    """Checks run, passed, failed, skipped, and the pass rate in percent (skipped in the denominator)."""
    agg = report.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
    )
    return agg.select(
        "total_checks", "passed", "failed", "skipped",
        ratio_half_up(F.col("passed") * 100, F.col("total_checks"), 1).alias("pass_rate"),
    )


def status_counts(report: DataFrame) -> DataFrame:
    """Checks per status, most frequent first (ties by status)."""
    counts = report.groupBy("status").agg(F.count(F.lit(1)).alias("check_count"))
    # At most one row per status value.
    w = Window.orderBy(F.desc("check_count"), F.asc("status"))
    return counts.select("status", "check_count", F.row_number().over(w).cast("int").alias("position"))


def status_by_table(report: DataFrame) -> DataFrame:
    """Checks per (table, status) pair that occurs."""
    return report.groupBy("table", "status").agg(F.count(F.lit(1)).alias("check_count"))


def error_rate_by_table(report: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded error rates of each table's checks (skipped count as 0)."""
    return report.groupBy("table").agg(F.avg(F.coalesce("error_rate", F.lit(0.0))).alias("mean_error_rate"))


def error_rate_by_metric(report: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded error rates per metric (skipped count as 0)."""
    return report.groupBy("metric").agg(F.avg(F.coalesce("error_rate", F.lit(0.0))).alias("mean_error_rate"))


def records_vs_errors(report: DataFrame) -> DataFrame:
    """Records examined against errors found, per check."""
    return report.select("table", "metric", "total", "error_count")


def error_rate_pivot(report: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Table x metric matrix of mean error rates, one column per metric named; absent checks are 0.0."""
    pivot = report.groupBy("table").pivot("metric", list(metrics)).agg(F.avg("error_rate"))
    return pivot.select("table", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in metrics])


def errors_by_table(report: DataFrame) -> DataFrame:
    """Sum of error counts per table, smallest first (ties by table)."""
    sums = report.groupBy("table").agg(F.coalesce(F.sum("error_count"), F.lit(0)).cast("long").alias("error_sum"))
    # One row per table.
    w = Window.orderBy(F.asc("error_sum"), F.asc("table"))
    return sums.select("table", "error_sum", F.row_number().over(w).cast("int").alias("position"))


def metric_counts(report: DataFrame) -> DataFrame:
    """Checks per metric, whatever their status."""
    return report.groupBy("metric").agg(F.count(F.lit(1)).alias("check_count"))


def error_rate_distribution(report: DataFrame) -> DataFrame:
    """Box-plot statistics of the error rates per metric, with 1.5 x IQR fences and outlier counts.

    Quartiles use linear interpolation at position 1 + (n - 1) p of the sorted rates.
    """
    rates = report.select("metric", F.coalesce("error_rate", F.lit(0.0)).alias("rate"))
    stats = rates.groupBy("metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("rate").alias("min"),
        F.percentile("rate", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.max("rate").alias("max"),
    )
    stats = stats.select(
        "metric", "n", "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    stats = stats.withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "upper_fence", F.col("q3") + 1.5 * F.col("iqr")
    )
    outliers = rates.join(stats.select("metric", "lower_fence", "upper_fence"), "metric").groupBy("metric").agg(
        F.count_if((F.col("rate") < F.col("lower_fence")) | (F.col("rate") > F.col("upper_fence"))).alias("outliers")
    )
    return stats.join(outliers, "metric").select(
        "metric", F.col("n").cast("long"), "min", "q1", "median", "q3", "max", "iqr", "lower_fence", "upper_fence",
        F.col("outliers").cast("long"),
    )


def pass_rate_vs_target(report: DataFrame, target: float = PASS_RATE_TARGET) -> DataFrame:
    """Pass rate against the target, with its band: low below 60, medium below 85, high from 85."""
    kpis = report_kpis(report)
    rate = F.col("pass_rate")
    return kpis.select(
        rate,
        F.lit(float(target)).alias("target"),
        (rate - F.lit(float(target))).alias("delta"),
        F.when(rate < 60, "low").when(rate < 85, "medium").otherwise("high").alias("band"),
    )


def quality_dashboard(report: DataFrame, metrics: Sequence[str]) -> dict[str, DataFrame]:
    """Every report analytic, by name."""
    return {
        "kpis": report_kpis(report),
        "status_counts": status_counts(report),
        "status_by_table": status_by_table(report),
        "error_rate_by_table": error_rate_by_table(report),
        "error_rate_by_metric": error_rate_by_metric(report),
        "records_vs_errors": records_vs_errors(report),
        "error_rate_pivot": error_rate_pivot(report, metrics),
        "errors_by_table": errors_by_table(report),
        "metric_counts": metric_counts(report),
        "error_rate_distribution": error_rate_distribution(report),
        "pass_rate_vs_target": pass_rate_vs_target(report),
    }
