"""The end-to-end governance run: profile, check, protect, stage and load, in order.

Each stage is logged as a run event whose message carries the run id. A stage that fails
stops the run. Every stage is idempotent (overwrites, snapshots, appends by business key),
so a stopped run can be resumed from its first stage without a logged success and ends in
the same state as an uninterrupted run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.runlog import append_events, read_log
from custodia.plans import profiling, protection, quality, staging, warehouse
from custodia.sources.tables import zone

Stage = tuple[str, str, Callable[[SparkSession, str], object]]


def _profile(spark: SparkSession, folder: str) -> None:
    profiling.profile_tables(spark, folder).write.mode("overwrite").parquet(
        f"{warehouse.warehouse_root(spark, folder)}/profiles")


def _check(spark: SparkSession, folder: str) -> None:
    quality.quality_run(spark, folder, log=False)


def _protect(spark: SparkSession, folder: str) -> None:
    failed = protection.secure_clinical_tables(spark, folder, log=False).where("status != 'ok'").collect()
    if failed:
        raise RuntimeError("; ".join(f"{r.table_name}: {r.status}" for r in failed))


def _stage(spark: SparkSession, folder: str) -> None:
    root = warehouse.warehouse_root(spark, folder)
    staging.load_staging(spark, folder, f"{root}/staging", f"{root}/quarantine")


def _load(spark: SparkSession, folder: str) -> None:
    root = warehouse.warehouse_root(spark, folder)
    warehouse.load_star_schema(spark, f"{root}/staging", f"{root}/star", datetime.now(timezone.utc))


# (stage name, run-log layer, job)
STAGES: list[Stage] = [
    ("profile", "profiling", _profile),
    ("check", "quality", _check),
    ("protect", "security", _protect),
    ("stage", "staging", _stage),
    ("load", "dwh", _load),
]


def _message(run_id: str, stage: str, text: str) -> str:
    return f"run {run_id} stage {stage}: {text}"


def completed_stages(spark: SparkSession, log_path: str, run_id: str) -> set[str]:
    """Stages of a run with a logged success."""
    prefix = f"run {run_id} stage "
    rows = (read_log(spark, log_path).where((F.col("status") == "success") & F.col("message").startswith(prefix))
            .select("message").distinct().collect())
    return {r.message[len(prefix):].split(":", 1)[0] for r in rows}


def run_all_stages(spark: SparkSession, folder: str, run_id: str | None = None, resume: bool = False,
                   stages: Sequence[Stage] = STAGES, log_path: str | None = None) -> DataFrame:
    """Run the stages in order, logging each; stop at the first error.

    With `resume=True`, stages that already logged a success for `run_id` are skipped. Before
    anything runs, the staging policy is checked against the staging types; a policy that
    masks or encrypts a typed (non-text) staging column stops the run before any write.
    Returns one row per stage: stage, status (success, failed, skipped, not_run), seconds, message.
    """
    run_id = run_id or uuid.uuid4().hex
    log_path = log_path or zone(spark, "runlog")
    conflicts = staging.policy_conflicts(spark, folder)
    if conflicts:
        # Checked before anything is written: protected text could not load into typed staging columns.
        raise ValueError(f"the staging policy protects typed columns: {conflicts}")
    done = completed_stages(spark, log_path, run_id) if resume else set()
    rows, failed = [], None
    for name, layer, job in stages:
        if failed is not None:
            rows.append((run_id, name, "not_run", None, f"stopped after {failed} failed"))
            continue
        if name in done:
            rows.append((run_id, name, "skipped", 0.0, "already succeeded"))
            continue
        started = time.monotonic()
        try:
            job(spark, folder)
        except Exception as exc:
            secs = time.monotonic() - started
            text = f"{type(exc).__name__}: {exc}"
            append_events(spark, log_path, [(layer, "failed", _message(run_id, name, text), secs)])
            rows.append((run_id, name, "failed", secs, text))
            failed = name
            continue
        secs = time.monotonic() - started
        append_events(spark, log_path, [(layer, "success", _message(run_id, name, "done"), secs)])
        rows.append((run_id, name, "success", secs, "done"))
    return spark.createDataFrame(rows, "run_id string, stage string, status string, seconds double, message string")
