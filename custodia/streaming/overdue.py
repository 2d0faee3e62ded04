"""Alerts for pipeline stages that do not end within their time limit, from a stream of stage events.

An event 'running' starts an attempt of a run's stage. It ends with the earliest 'success' or 'failed' that is later than
its start and not later than the next start. Events may arrive in any order and however late. So the stream keeps the
different events of every run and stage, a handful each, and judges a stage anew when one arrives; an alert that a late
event disproves is withdrawn. Time is the latest event time seen, which also makes stages overdue that fall silent.

Each micro-batch writes its alerts under its own number, and the stages that are not due yet to one of two `waiting`
tables in turn: a batch that runs again after a failure finds what the batch before it left, and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.sinks import path_exists

_ATTEMPTS = "array<struct<started_at: timestamp, deadline: timestamp, ended_at: timestamp>>"
_ALERTS = f"run_id bigint, stage string, attempts {_ATTEMPTS}, batch bigint"
_WAITING = f"{_ALERTS}, seen timestamp"


def _late_attempts(limits: Mapping[str, int]) -> Column:
    """The attempts of a stage that have not ended within its limit, as far as its `events` tell."""
    times = lambda *statuses: F.array_sort(F.array_distinct(F.transform(
        F.filter("events", lambda e: e["status"].isin(*statuses) & e["event_time"].isNotNull()), lambda e: e["event_time"])))
    starts, ends = times("running"), times("success", "failed")
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("stage")]

    def attempt(start: Column) -> Column:
        following = F.array_min(F.filter(starts, lambda t: t > start))
        end = F.array_min(F.filter(ends, lambda t: (t > start) & (following.isNull() | (t <= following))))
        return F.struct(start.alias("started_at"), F.timestamp_micros(F.unix_micros(start) + limit * 1_000_000).alias("deadline"), end.alias("ended_at"))

    late = lambda a: a["ended_at"].isNull() | (a["ended_at"] > a["deadline"])
    return F.filter(F.transform(starts, attempt), late).cast(_ATTEMPTS)


def _waiting(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Stages that were not due after a batch, and a row without a run that carries the latest event time."""
    path = f"{folder}/waiting/{batch_id % 2}"
    rows = spark.read.schema(_WAITING).parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else spark.createDataFrame([], _WAITING)
    return rows.where(F.col("batch") == batch_id).select("run_id", "stage", "attempts", "seen")


def overdue_stream(stream: DataFrame, folder: str, limits: Mapping[str, int], checkpoint: str):
    """Keep the alerts in `folder` up to date while stage events (run_id, stage, status, event_time) arrive.

    `limits` gives seconds by stage; stages without a limit are never overdue. Their
    events, and those without a run, only tell the time.
    """
    limited = F.col("stage").isin(*limits)
    stages = stream.groupBy("run_id", "stage").agg(
        F.collect_set(F.when(limited, F.struct("event_time", "status"))).alias("events"), F.max("event_time").alias("seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("run_id", "stage", _late_attempts(limits).alias("attempts"), "seen", F.lit(True).alias("changed"))
        waiting = _waiting(spark, folder, batch_id - 1).withColumn("changed", F.lit(False))
        # The newest word on each stage. The row without a run only carries the time.
        both = changed.unionByName(waiting).groupBy("run_id", "stage").agg(
            F.max_by("attempts", "changed").alias("attempts"), F.max("seen").alias("seen"), F.max("changed").alias("changed"))
        both = both.persist()
        try:
            seen = F.timestamp_micros(F.lit(both.agg(F.unix_micros(F.max("seen"))).first()[0]).cast("long"))
            number = F.lit(batch_id).cast("long").alias("batch")
            past = F.filter("attempts", lambda a: a["deadline"] < seen)
            # An empty list withdraws earlier alerts.
            alerts = both.where(F.col("run_id").isNotNull() & limited).select("run_id", "stage", past.alias("attempts"), number, "changed")
            alerts.where(F.col("changed") | (F.size("attempts") > 0)).drop("changed").write.mode("overwrite").parquet(f"{folder}/alerts/{batch_id}")
            open_stages = both.where(F.col("run_id").isNotNull() & F.exists("attempts", lambda a: a["deadline"] >= seen))
            time = spark.createDataFrame([(None, None, None, batch_id, None)], _WAITING).withColumn("seen", seen)
            open_stages.select("run_id", "stage", "attempts", number, "seen").unionByName(time).write.mode(
                "overwrite").parquet(f"{folder}/waiting/{batch_id % 2}")
        finally:
            both.unpersist()

    return stages.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def overdue_stages(spark: SparkSession, folder: str, at_end: bool = False) -> DataFrame:
    """The alerts that stand: (run_id, stage, started_at, deadline, ended_at), with a null end for attempts still open.

    With `at_end` no more events are expected, so stages that are still waiting count as overdue too.
    """
    if not path_exists(spark, f"{folder}/alerts"):
        return spark.createDataFrame([], _ALERTS).select("run_id", "stage", F.inline("attempts"))
    alerts = spark.read.schema(_ALERTS).parquet(f"{folder}/alerts/*").withColumn("waiting", F.lit(False))
    if at_end:
        last = spark.read.schema(_WAITING).parquet(f"{folder}/waiting/*").agg(F.max("batch")).first()[0]
        waiting = _waiting(spark, folder, last).where("run_id is not null").drop("seen")
        alerts = alerts.unionByName(waiting.select("*", F.lit(last).cast("long").alias("batch"), F.lit(True).alias("waiting")))
    newest = alerts.groupBy("run_id", "stage").agg(F.max_by("attempts", F.struct("batch", "waiting")).alias("attempts"))
    return newest.select("run_id", "stage", F.inline("attempts"))
