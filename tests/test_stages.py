"""A run that stops in every stage, and is resumed each time, leaves the same tables as one without a stop."""

import os

import pytest

from custodia.plans import stages, warehouse
from custodia.sources.sinks import latest_snapshot
from custodia.sources.tables import WORKSPACE_CONF, zone

# Set anew by every run.
TIMES = ("load_date", "start_date", "end_date")


@pytest.fixture()
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def tables(spark, folder):
    """All rows of the warehouse, the staging tables (encrypted columns apart) and the sizes of the secured ones."""
    root = warehouse.warehouse_root(spark, folder)
    paths = {t: f"{root}/star/{t}" for t in ("dim_date", "dim_location", "fact_admissions", "fact_appointments", "rejected_admissions", "rejected_appointments")}
    paths |= {t: latest_snapshot(spark, f"{root}/star/{t}") for t in ("dim_patient", "dim_healthcare")}
    paths |= {f"staging {t}": f"{root}/staging/{t}" for t in ("rooms", "admissions", "appointments")}
    found = {n: spark.read.parquet(p).drop(*TIMES, "diagnosis") for n, p in paths.items()}
    rows = {n: sorted(map(repr, df.collect())) for n, df in found.items()}
    secured = {t: spark.read.parquet(f"{zone(spark, 'secured')}/{t}").count() for t in ("patients", "admissions")}
    return rows, secured


def test_stopped_run_ends_like_an_uninterrupted_one(spark, small, scratch_dir):
    before = spark.conf.get(WORKSPACE_CONF)
    # Profiles do not feed the other stages and take most of the time.
    jobs = [s for s in stages.STAGES if s[0] != "profile"]

    def stops_after(job):
        def run(*args):
            job(*args)
            raise RuntimeError("stopped before the success was logged")
        return run

    try:
        spark.conf.set(WORKSPACE_CONF, f"{scratch_dir}/whole")
        assert [r.status for r in stages.run_all_stages(spark, small, "a", stages=jobs).collect()] == ["success"] * len(jobs)
        expected = tables(spark, small)
        spark.conf.set(WORKSPACE_CONF, f"{scratch_dir}/stopped")
        for i in range(len(jobs)):
            broken = [(n, layer, stops_after(job) if k == i else job) for k, (n, layer, job) in enumerate(jobs)]
            found = stages.run_all_stages(spark, small, "b", resume=True, stages=broken).collect()
            assert [r.status for r in found] == ["skipped"] * max(i - 1, 0) + ["success"] * min(i, 1) + ["failed"] + ["not_run"] * (len(jobs) - i - 1)
        last = stages.run_all_stages(spark, small, "b", resume=True, stages=jobs).collect()
        assert [r.status for r in last] == ["skipped"] * (len(jobs) - 1) + ["success"]
        assert tables(spark, small) == expected
    finally:
        spark.conf.set(WORKSPACE_CONF, before)
