"""Quality jobs over the hospital tables: the checks, a stamped report run, and its analytics.

Each job takes a SparkSession and the folder holding the tables as `NAME.parquet`.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import quality as Q
from custodia.operators import report as R
from custodia.operators.runlog import log_event
from custodia.plans.hospital import CLINICAL_TABLES, HOSPITAL_RULES, METRICS
from custodia.sources.tables import read_parquet_tables, zone

# Independent DuckDB statement of the 36 hospital checks, used as the expected result in tests.
RUN_CHECKS_SQL = (Path(__file__).with_name("run_checks.sql")).read_text()


def clinical_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_parquet_tables(spark, folder, CLINICAL_TABLES)


def completeness_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Share of null cells of each clinical table; fails above 10 % missing."""
    tables = clinical_tables(spark, folder)
    parts = [Q.check_completeness(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def uniqueness_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary-key values of each clinical table; any repeat fails."""
    tables = clinical_tables(spark, folder)
    parts = [Q.check_uniqueness(df, name, HOSPITAL_RULES[name].key) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned child rows of each declared foreign key; fails above 5 %."""
    tables = clinical_tables(spark, folder)
    parts = [
        Q.check_foreign_key(df, name, fk.column, tables[fk.parent], fk.parent_key)
        for name, df in tables.items()
        for fk in HOSPITAL_RULES[name].foreign_keys
        if fk.parent in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hospital_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All 36 declared checks of the clinical tables in one result."""
    return Q.run_checks(clinical_tables(spark, folder), HOSPITAL_RULES)


class QualityGateFailed(RuntimeError):
    """Raised by `quality_run(..., on_fail='raise')` after the report is stored."""


def quality_run(spark: SparkSession, folder: str, run_id: str | None = None,
                run_ts: datetime | None = None, on_fail: str = "report", log: bool = True) -> DataFrame:
    """Run the checks, store them as one report stamped with a fresh run id and the start time.

    The report goes to the `reports` zone (one partition per run, earlier runs kept) and, unless the
    caller logs the run, one `quality` event goes to the run log. With `on_fail='report'` (the default) a failed check
    does not fail the job; with `on_fail='raise'` the job raises `QualityGateFailed` once the
    report and the event are stored.
    """
    run_ts = run_ts or datetime.now(timezone.utc)
    run_id = run_id or str(uuid.uuid4())
    started = datetime.now(timezone.utc)
    try:
        stored = R.write_report(hospital_checks(spark, folder), zone(spark, "reports"), run_id, run_ts)
        failed = stored.where(F.col("status") == Q.FAIL).count()
    except Exception as exc:
        if log:
            log_event(spark, zone(spark, "runlog"), "quality", "failed", str(exc),
                      (datetime.now(timezone.utc) - started).total_seconds())
        raise
    if log:
        log_event(spark, zone(spark, "runlog"), "quality", "success", f"Report {run_id} saved; {failed} checks failed.",
                  (datetime.now(timezone.utc) - started).total_seconds())
    if on_fail == "raise" and failed:
        raise QualityGateFailed(f"{failed} checks failed in run {run_id}")
    return stored


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return R.report_kpis(hospital_checks(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.status_counts(hospital_checks(spark, folder))


def status_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.status_by_table(hospital_checks(spark, folder))


def error_rate_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.error_rate_by_table(hospital_checks(spark, folder))


def error_rate_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    return R.error_rate_by_metric(hospital_checks(spark, folder))


def records_vs_errors(spark: SparkSession, folder: str) -> DataFrame:
    return R.records_vs_errors(hospital_checks(spark, folder))


def error_rate_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return R.error_rate_pivot(hospital_checks(spark, folder), METRICS)


def errors_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.errors_by_table(hospital_checks(spark, folder))


def metric_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.metric_counts(hospital_checks(spark, folder))


def error_rate_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.error_rate_distribution(hospital_checks(spark, folder))


def pass_rate_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    return R.pass_rate_vs_target(hospital_checks(spark, folder))


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """All report analytics in one long table: (section, table, metric, status, measure, value).

    The checks are materialised once (a checkpoint in the shared work area) and every
    section is a small aggregate over them.
    """
    zone(spark, "checkpoints")
    report = hospital_checks(spark, folder).checkpoint()
    parts = []
    for section, df in R.quality_dashboard(report, METRICS).items():
        keys = [c for c in ("table", "metric", "status") if c in df.columns]
        measures = [c for c in df.columns if c not in keys]
        long = df.select(
            F.lit(section).alias("section"),
            *[F.col(k).alias(k) if k in keys else F.lit(None).cast("string").alias(k) for k in ("table", "metric", "status")],
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("measure"),
                         (F.col(m).cast("double") if m != "band" else F.lit(None).cast("double")).alias("value"),
                         (F.col(m).cast("string")).alias("text"))
                for m in measures
            ])).alias("_m"),
        )
        parts.append(long.select("section", "table", "metric", "status", "_m.measure", "_m.value", "_m.text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Independent DuckDB statements of the report analytics over the 36 checks, used as the
# expected results in tests.
_REPORT = f"WITH report AS ({RUN_CHECKS_SQL})\n"
REPORT_KPIS_SQL = _REPORT + """SELECT count(*)::BIGINT AS total_checks,
  count(*) FILTER (WHERE status = 'PASS')::BIGINT AS passed,
  count(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'SKIPPED')::BIGINT AS skipped,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE ((2000 * count(*) FILTER (WHERE status = 'PASS') + count(*)) // (2 * count(*))) / 10.0 END::DOUBLE AS pass_rate
FROM report"""
STATUS_COUNTS_SQL = _REPORT + """SELECT status, count(*)::BIGINT AS check_count,
  (row_number() OVER (ORDER BY count(*) DESC, status))::INT AS position
FROM report GROUP BY status"""
STATUS_BY_TABLE_SQL = _REPORT + 'SELECT "table", status, count(*)::BIGINT AS check_count FROM report GROUP BY ALL'
ERROR_RATE_BY_TABLE_SQL = _REPORT + 'SELECT "table", avg(coalesce(error_rate, 0.0)) AS mean_error_rate FROM report GROUP BY ALL'
ERROR_RATE_BY_METRIC_SQL = _REPORT + "SELECT metric, avg(coalesce(error_rate, 0.0)) AS mean_error_rate FROM report GROUP BY ALL"
RECORDS_VS_ERRORS_SQL = _REPORT + 'SELECT "table", metric, total, error_count FROM report'
ERROR_RATE_PIVOT_SQL = _REPORT + """SELECT "table",
  coalesce(avg(error_rate) FILTER (WHERE metric = 'completeness'), 0.0) AS completeness,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'uniqueness'), 0.0) AS uniqueness,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'fk_department_id'), 0.0) AS fk_department_id,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'fk_room_id'), 0.0) AS fk_room_id,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'fk_patient_id'), 0.0) AS fk_patient_id,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'fk_doctor_id'), 0.0) AS fk_doctor_id,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'fk_bed_id'), 0.0) AS fk_bed_id,
  coalesce(avg(error_rate) FILTER (WHERE metric = 'fk_appointment_id'), 0.0) AS fk_appointment_id
FROM report GROUP BY "table\""""
ERRORS_BY_TABLE_SQL = _REPORT + """SELECT "table", sum(error_count)::BIGINT AS error_sum,
  (row_number() OVER (ORDER BY sum(error_count), "table"))::INT AS position
FROM report GROUP BY "table\""""
METRIC_COUNTS_SQL = _REPORT + "SELECT metric, count(*)::BIGINT AS check_count FROM report GROUP BY metric"
ERROR_RATE_DISTRIBUTION_SQL = _REPORT + """, s AS (
  SELECT metric, count(*)::BIGINT AS n, min(error_rate) AS mn,
    quantile_cont(error_rate, 0.25) AS q1, quantile_cont(error_rate, 0.5) AS med,
    quantile_cont(error_rate, 0.75) AS q3, max(error_rate) AS mx
  FROM report GROUP BY metric)
SELECT s.metric, n, mn AS min, q1, med AS median, q3, mx AS max, q3 - q1 AS iqr,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT count(*) FROM report r WHERE r.metric = s.metric
     AND (r.error_rate < q1 - 1.5 * (q3 - q1) OR r.error_rate > q3 + 1.5 * (q3 - q1)))::BIGINT AS outliers
FROM s"""
PASS_RATE_VS_TARGET_SQL = f"WITH k AS ({REPORT_KPIS_SQL})\n" + """SELECT pass_rate, 90.0::DOUBLE AS target,
  pass_rate - 90.0 AS delta,
  CASE WHEN pass_rate < 60 THEN 'low' WHEN pass_rate < 85 THEN 'medium' ELSE 'high' END AS band
FROM k"""
COMPLETENESS_SQL = f"SELECT * FROM ({RUN_CHECKS_SQL}) WHERE metric = 'completeness'"
UNIQUENESS_SQL = f"SELECT * FROM ({RUN_CHECKS_SQL}) WHERE metric = 'uniqueness'"
FOREIGN_KEY_SQL = f"SELECT * FROM ({RUN_CHECKS_SQL}) WHERE metric LIKE 'fk_%'"
