"""The run log: an append-only table of stage outcomes and the figures built on it.

Events have `id, layer, status, message, duration_seconds, timestamp` (UTC). The stored
log is partitioned by UTC date so that time-window reads prune whole days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.datetime import utc_date
from custodia.functions.numbers import ratio_half_up
from custodia.operators.ordering import number_rows

EVENT_COLUMNS = ["id", "layer", "status", "message", "duration_seconds", "timestamp"]
EVENT_SCHEMA = "id bigint, layer string, status string, message string, duration_seconds double, timestamp timestamp"


def distinct_events(events: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once."""
    return events.select(*EVENT_COLUMNS).dropDuplicates()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log (empty if nothing was appended yet)."""
    try:
        return spark.read.parquet(path).select(*EVENT_COLUMNS)
    except Exception as exc:  # a log that was never written
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], EVENT_SCHEMA)
        raise


def write_log(events: DataFrame, path: str, mode: str = "append") -> None:
    """Store events partitioned by their UTC date."""
    (
        events.select(*EVENT_COLUMNS)
        .withColumn("event_date", utc_date(F.col("timestamp")))
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(path)
    )


def append_events(
    spark: SparkSession,
    path: str,
    events: Sequence[tuple[str, str, str | None, float | None]],
    at: datetime | None = None,
) -> DataFrame:
    """Append `(layer, status, message, duration_seconds)` outcomes with ids after the greatest stored id.

    All events of one call carry the UTC time of the call. Returns the appended rows as read back.
    """
    at = at or datetime.now(timezone.utc)
    last = read_log(spark, path).agg(F.max("id")).first()[0] or 0
    rows = [(last + i + 1, layer, status, message, None if d is None else float(d), at)
            for i, (layer, status, message, d) in enumerate(events)]
    write_log(spark.createDataFrame(rows, EVENT_SCHEMA), path)
    return read_log(spark, path).where(F.col("id") > last)


def log_event(spark: SparkSession, path: str, layer: str, status: str,
              message: str | None = None, duration_seconds: float | None = None) -> None:
    """Append one event."""
    append_events(spark, path, [(layer, status, message, duration_seconds)])


def recent_events(events: DataFrame, n: int = 50) -> DataFrame:
    """The n newest events (by timestamp, then id), newest first with position 1."""
    top = distinct_events(events).orderBy(F.desc("timestamp"), F.desc("id")).limit(n)
    # At most n rows after the distributed top-n.
    w = Window.orderBy(F.desc("timestamp"), F.desc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), *EVENT_COLUMNS)


def in_window(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Events with start <= timestamp < end; of a log stored by date, only the window's dates are read."""
    window = events.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    if "event_date" in events.columns:
        days = [utc_date(F.lit(t)) for t in (start, end)]
        window = window.where(F.col("event_date").between(*days))
    return window


def events_between(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Events with start <= timestamp < end, oldest first, numbered from 1."""
    out = number_rows(distinct_events(in_window(events, start, end)), ["timestamp", "id"])
    return out.select(F.col("position").cast("int"), *EVENT_COLUMNS)


def all_events(events: DataFrame) -> DataFrame:
    """The whole log oldest first, numbered from 1; late events sit where their timestamp puts them."""
    out = number_rows(distinct_events(events), ["timestamp", "id"])
    return out.select("position", *EVENT_COLUMNS)


def run_summary(events: DataFrame, today: date) -> DataFrame:
    """Total events, success rate in percent (one decimal), events on `today` (UTC) and failures."""
    agg = distinct_events(events).agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "success").alias("ok"),
        F.count_if(utc_date(F.col("timestamp")) == F.lit(today)).alias("runs_today"),
        F.count_if(F.col("status") == "failed").alias("failures"),
    )
    return agg.select(
        "total_runs", ratio_half_up(F.col("ok") * 100, F.col("total_runs"), 1).alias("success_rate"),
        "runs_today", "failures",
    )


def daily_status(events: DataFrame) -> DataFrame:
    """Per UTC date: run, failed and running counts."""
    return distinct_events(events).groupBy(utc_date(F.col("timestamp")).alias("date")).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.count_if(F.col("status") == "running").alias("running_count"),
    )


def run_calendar(events: DataFrame, year: int, month: int, today: date) -> DataFrame:
    """Each day of a month with its event count and calendar status.

    After today: 'upcoming'. Today: 'scheduled_today' without events, else 'failed',
    'running' or 'success' in that priority. Earlier: 'none' without events, 'failed' if
    any failed, else 'success'.
    """
    spark = events.sparkSession
    first = date(year, month, 1)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.last_day(F.lit(first)))).alias("date")
    )
    first_ts = datetime(year, month, 1, tzinfo=timezone.utc)
    next_ts = datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=timezone.utc)
    in_month = events.where((F.col("timestamp") >= F.lit(first_ts)) & (F.col("timestamp") < F.lit(next_ts)))
    counts = daily_status(in_month)
    cal = days.join(counts, "date", "left")
    n = F.coalesce(F.col("run_count"), F.lit(0))
    failed = F.coalesce(F.col("failed_count"), F.lit(0)) > 0
    running = F.coalesce(F.col("running_count"), F.lit(0)) > 0
    today_lit = F.lit(today)
    status = (
        F.when(F.col("date") > today_lit, "upcoming")
        .when(F.col("date") == today_lit,
              F.when(n == 0, "scheduled_today").when(failed, "failed").when(running, "running").otherwise("success"))
        .otherwise(F.when(n == 0, "none").when(failed, "failed").otherwise("success"))
    )
    return cal.select(
        F.dayofmonth("date").cast("int").alias("day"), "date", n.cast("long").alias("run_count"), status.alias("status")
    )
