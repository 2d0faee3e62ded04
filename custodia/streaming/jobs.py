"""Streaming jobs over folders of arriving Parquet files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from custodia.functions.datetime import utc_date
from custodia.operators import protect as X
from custodia.operators.runlog import EVENT_COLUMNS, read_log, write_log
from custodia.operators.warehouse import DimensionSpec


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files arriving in `folder`, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_available(query_builder) -> StreamingQuery:
    """Start a query that processes what is available now, wait for it, and return it."""
    q = query_builder.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


# ---------------------------------------------------------------------------------------------
# Protection


def secure_stream(stream: DataFrame, policy: X.Policy, key: str, target: str, checkpoint: str):
    """Protected rows of a stream written once each to `target` (file sink with commit log)."""
    secured = X.apply_policy(stream, policy, key)
    return (secured.writeStream.format("parquet").option("path", target)
            .option("checkpointLocation", checkpoint).outputMode("append"))


# ---------------------------------------------------------------------------------------------
# Run log


def append_events_stream(stream: DataFrame, log_path: str, checkpoint: str):
    """Append streamed events to the stored log, each id once whichever batch it comes in.

    Each micro-batch is reduced to one row per id and anti-joined with the stored log before
    it is appended, so a batch replayed after a failure adds nothing the first attempt wrote.
    Late events are kept however late.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*EVENT_COLUMNS).dropDuplicates(["id"])
        stored = read_log(spark, log_path).select("id")
        new = rows.join(stored, "id", "left_anti")
        write_log(new, log_path)

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def daily_status_stream(stream: DataFrame, updates_path: str, checkpoint: str, lateness: str = "3 days"):
    """Per-UTC-day run, failed and running counts, maintained in update mode.

    Copies are dropped within the watermark; events more than `lateness` behind the latest
    timestamp seen may be dropped. Every micro-batch appends its updated days under its batch
    id; `read_daily_status` keeps the newest row per day.
    """
    dedup = stream.withWatermark("timestamp", lateness).dropDuplicates(["id", "timestamp"])
    per_day = dedup.groupBy(F.window("timestamp", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.count_if(F.col("status") == "failed").alias("failed_count"),
        F.count_if(F.col("status") == "running").alias("running_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(utc_date(F.col("w.start")).alias("date"), "run_count", "failed_count", "running_count",
                      F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}"))

    return per_day.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def read_daily_status(spark: SparkSession, updates_path: str) -> DataFrame:
    """The newest counts of every day, with its status."""
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("date").agg(F.max_by(F.struct("run_count", "failed_count", "running_count"),
                                                  "batch_id").alias("s"))
    return latest.select(
        "date", F.col("s.run_count").cast("long").alias("run_count"),
        F.col("s.failed_count").cast("long").alias("failed_count"),
        F.col("s.running_count").cast("long").alias("running_count"),
        F.when(F.col("s.failed_count") > 0, "failed").otherwise("success").alias("status"))


# ---------------------------------------------------------------------------------------------
# Dimension upserts


def dimension_upsert_stream(stream: DataFrame, root: str, spec: DimensionSpec, checkpoint: str, loader):
    """Apply each micro-batch to a dimension with `loader(batch, root, spec, load_ts)`, which
    writes a new snapshot; the batch's processing time is the load time.

    A key that arrives with different rows in one batch keeps the greatest row, a fixed,
    deterministic choice because nothing orders such versions.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        attrs = list(spec.attributes)
        rows = batch.select(*spec.business_key, *attrs).dropDuplicates()
        last = rows.groupBy(*spec.business_key).agg(F.max(F.struct(*attrs)).alias("_v")).select(
            *spec.business_key, *[F.col(f"_v.{a}").alias(a) for a in attrs])
        if last.limit(1).count():
            loader(last, root, spec, datetime.now(timezone.utc))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
