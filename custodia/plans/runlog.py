"""Run-log jobs over the stored orchestration log (`run_events.parquet`)."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.tables import open_parquet
from custodia.operators import runlog as L

# Example reporting parameters of the run-log views: a summary day, a month with its
# "today", and a one-month window.
SUMMARY_DAY = date(2026, 6, 15)
CALENDAR_YEAR, CALENDAR_MONTH, CALENDAR_TODAY = 2026, 2, date(2026, 2, 14)
WINDOW_START = datetime(2026, 3, 1, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 4, 1, tzinfo=timezone.utc)


def events(spark: SparkSession, folder: str) -> DataFrame:
    return open_parquet(spark, f"{folder.rstrip('/')}/run_events.parquet")


def recent(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """The 50 newest events, newest first."""
    return L.recent_events(events(spark, folder), n)


def between(spark: SparkSession, folder: str, start: datetime = WINDOW_START, end: datetime = WINDOW_END) -> DataFrame:
    """Events of March 2026 (half-open window), oldest first."""
    return L.events_between(events(spark, folder), start, end)


def everything(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log, oldest first."""
    return L.all_events(events(spark, folder))


def summary(spark: SparkSession, folder: str, today: date = SUMMARY_DAY) -> DataFrame:
    """Headline figures as of `today`."""
    return L.run_summary(events(spark, folder), today)


def calendar(spark: SparkSession, folder: str, year: int = CALENDAR_YEAR, month: int = CALENDAR_MONTH,
             today: date = CALENDAR_TODAY) -> DataFrame:
    """The run calendar of one month."""
    return L.run_calendar(events(spark, folder), year, month, today)


def dashboard(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Summary, month calendar and the `n` newest events in one long table (section, position, date, name, value, text)."""
    ev = events(spark, folder)
    s = L.run_summary(ev, CALENDAR_TODAY)
    cal = L.run_calendar(ev, CALENDAR_YEAR, CALENDAR_MONTH, CALENDAR_TODAY)
    rec = L.recent_events(ev, n)
    summary_rows = s.select(F.explode(F.array(
        *[F.struct(F.lit(None).cast("bigint").alias("position"), F.lit(None).cast("date").alias("date"),
                   F.lit(c).alias("name"), F.col(c).cast("double").alias("value"), F.lit(None).cast("string").alias("text"))
          for c in s.columns]
    )).alias("r")).select(F.lit("summary").alias("section"), "r.*")
    cal_rows = cal.select(F.lit("calendar").alias("section"), F.col("day").cast("bigint").alias("position"), "date",
                          F.lit("run_count").alias("name"), F.col("run_count").cast("double").alias("value"),
                          F.col("status").alias("text"))
    rec_rows = rec.select(F.lit("recent").alias("section"), F.col("position").cast("bigint"),
                          F.lit(None).cast("date").alias("date"), F.col("layer").alias("name"),
                          F.col("duration_seconds").alias("value"), F.col("status").alias("text"))
    return summary_rows.unionByName(cal_rows).unionByName(rec_rows)


# Independent DuckDB statements of the run-log views, used as the expected results in tests.
_DISTINCT = ("WITH ev AS (SELECT DISTINCT id, layer, status, message, duration_seconds, "
             "timezone('UTC', timestamp) AS timestamp FROM run_events)\n")
RECENT_EVENTS_SQL = _DISTINCT + """SELECT (row_number() OVER (ORDER BY timestamp DESC, id DESC))::INT AS position, *
FROM ev ORDER BY timestamp DESC, id DESC LIMIT 50"""
EVENTS_BETWEEN_SQL = _DISTINCT + """SELECT (row_number() OVER (ORDER BY timestamp, id))::INT AS position, *
FROM ev WHERE timestamp >= TIMESTAMP '2026-03-01 00:00:00' AND timestamp < TIMESTAMP '2026-04-01 00:00:00'"""
ALL_EVENTS_SQL = _DISTINCT + "SELECT (row_number() OVER (ORDER BY timestamp, id))::BIGINT AS position, * FROM ev"
RUN_SUMMARY_SQL = _DISTINCT + """SELECT count(*)::BIGINT AS total_runs,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE ((2000 * count(*) FILTER (WHERE status = 'success') + count(*)) // (2 * count(*))) / 10.0 END::DOUBLE AS success_rate,
  count(*) FILTER (WHERE CAST(timestamp AS DATE) = DATE '2026-06-15')::BIGINT AS runs_today,
  count(*) FILTER (WHERE status = 'failed')::BIGINT AS failures
FROM ev"""
RUN_CALENDAR_SQL = _DISTINCT + """, days AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2026-02-28', INTERVAL 1 DAY) t(d)),
per_day AS (
  SELECT CAST(timestamp AS DATE) AS date, count(*) AS n,
    count(*) FILTER (WHERE status = 'failed') AS f, count(*) FILTER (WHERE status = 'running') AS r
  FROM ev GROUP BY 1)
SELECT CAST(extract(day FROM days.date) AS INT) AS day, days.date, coalesce(n, 0)::BIGINT AS run_count,
  CASE WHEN days.date > DATE '2026-02-14' THEN 'upcoming'
       WHEN days.date = DATE '2026-02-14' THEN
         CASE WHEN coalesce(n, 0) = 0 THEN 'scheduled_today' WHEN f > 0 THEN 'failed' WHEN r > 0 THEN 'running' ELSE 'success' END
       ELSE CASE WHEN coalesce(n, 0) = 0 THEN 'none' WHEN f > 0 THEN 'failed' ELSE 'success' END END AS status
FROM days LEFT JOIN per_day USING (date)"""
