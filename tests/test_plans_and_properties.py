"""Plan shape of the main jobs, and properties that must hold for any input."""

import base64

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from custodia.operators import protect as X
from custodia.operators import warehouse as W
from custodia.operators.runlog import in_window
from custodia.plans import profiling, protection, quality, runlog, warehouse

KEY = base64.urlsafe_b64encode(bytes(range(32, 64))).decode()
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    quality.hospital_checks, profiling.null_counts, profiling.profile_cardinality, profiling.profile_top_values,
    profiling.profile_histogram, protection.protect_admissions, warehouse.appointments_view_job,
    warehouse.healthcare_view_job, warehouse.lookup_location_key, runlog.everything,
])
def test_no_python_or_cartesian_nodes(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [n for n in FORBIDDEN if n in plan]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(in_window(runlog.events(spark, sf001), runlog.WINDOW_START, runlog.WINDOW_END))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=12))
def test_decrypt_undoes_encrypt(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    back = X.decrypt_columns(X.encrypt_columns(df, ["v"], KEY), ["v"], KEY)
    assert {r.i: r.v for r in back.collect()} == dict(enumerate(values))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=8)), min_size=1, max_size=12))
def test_mask_depends_on_prefix_and_length_only(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.v for r in X.mask_columns(df, ["v"]).collect()}
    for i, v in enumerate(values):
        assert got[i] == (None if v is None else (v[:2] + "****" if len(v) > 2 else "****"))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=6))
def test_lookup_keeps_rows_and_partitioning_does_not_matter(spark, rooms, parts):
    dim = spark.createDataFrame([(k, k // 3) for k in range(1, 40)], "key long, room long")
    facts = spark.createDataFrame([(i, r) for i, r in enumerate(rooms)], "fid int, room long").repartition(parts)
    matched, rejected = W.lookup_key(facts, dim, {"room": "room"}, "key")
    got = {r.fid: r.key for r in matched.collect()}
    assert len(got) + rejected.count() == len(rooms)
    assert got == {i: min(k for k in range(1, 40) if k // 3 == r) for i, r in enumerate(rooms) if r <= 13}


def test_policy_conflicts_are_found_before_writing(spark, sf001):
    from custodia.plans import staging
    from custodia.plans.protection import HOSPITAL_POLICY
    assert staging.policy_conflicts(spark, sf001) == []
    assert sorted(staging.policy_conflicts(spark, sf001, HOSPITAL_POLICY)) == [
        ("admissions", "total_cost"), ("doctors", "salary")]
