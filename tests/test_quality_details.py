"""Trends, traced errors, quality dimensions, patient histories and extreme values against independent answers."""

import contextlib
import io
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

from custodia.operators import profile as P
from custodia.plans import patients, profiling, quality, quality_details as D
from tests.oracle import assert_same, duck


def test_trend_matches_sql(spark, sf001):
    assert_same(D.quality_trend(spark, sf001), duck(sf001, ["quality_history"]), D.QUALITY_TREND_SQL)


def test_traced_values_add_up_to_the_checks(spark, sf001):
    found = defaultdict(list)
    for r in D.trace_quality_errors(spark, sf001).collect():
        found[r.table, r.metric].append(r.row_count)
    for c in quality.hospital_checks(spark, sf001).collect():
        rows = found.get((c.table, c.metric), [])
        assert (len(rows) if c.metric == "uniqueness" else sum(rows)) == c.error_count, (c.table, c.metric)


def test_rules_of_further_dimensions(spark, sf001):
    rows = {(r.table, r.metric): r for r in D.six_dimensions(spark, sf001).collect()}
    assert len(rows) == 41
    adm, beds = (pd.read_parquet(f"{sf001}/{t}.parquet") for t in ("admissions", "beds"))
    known = dict(zip(beds.bed_id, beds.room_id))
    wrong = sum(b in known and known[b] != r for b, r in zip(adm.bed_id, adm.room_id))
    assert rows["admissions", "room"].error_count == wrong and rows["admissions", "room"].total == len(adm)
    days = pd.to_datetime(adm.admission_date.str.replace("T", " ")), pd.to_datetime(adm.discharge_date.str.replace("T", " "))
    assert rows["admissions", "stay"].error_count == int((days[1] < days[0]).sum())
    status = pd.read_parquet(f"{sf001}/appointments.parquet").status
    assert rows["appointments", "status"].error_count == int((status.notna() & ~status.isin(D.APPOINTMENT_STATUSES)).sum())


def test_histories_match_a_walk_through_the_registrations(spark, sf001):
    frame = pd.read_parquet(f"{sf001}/registrations.parquet").drop_duplicates()
    frame = frame.sort_values(["patient_id", "registered_at", "registration_id"]).drop_duplicates(["patient_id", "registered_at"], keep="last")
    clean = lambda v: None if pd.isna(v) else v
    expected = []
    for patient, rows in frame.groupby("patient_id"):
        fixed, versions = None, []
        for r in rows.itertuples():
            own = tuple(clean(getattr(r, c)) for c in patients.FIXED)
            fixed = fixed or own
            if own == fixed:
                if not versions or versions[-1][0] != clean(r.address):
                    versions.append([clean(r.address), None, r.registered_at])
                versions[-1][1] = clean(r.phone)
        expected += [(patient, i + 1, a, p, s.timestamp()) for i, (a, p, s) in enumerate(versions)]
    got = patients.patient_history(spark, sf001).selectExpr("*", "unix_micros(start_date) / 1e6 AS at").collect()
    assert sorted((r.patient_id, r.version, r.address or "", r.phone or "", round(r["at"], 3)) for r in got) == sorted(
        (i, v, a or "", p or "", round(s, 3)) for i, v, a, p, s in expected)
    assert sum(r.is_current for r in got) == frame.patient_id.nunique()


def test_extreme_values_are_ordered_by_value(spark):
    df = spark.createDataFrame([(float(i), i - 15, str(i)) for i in range(30)] + [(float("nan"), None, None)], "x double, n long, t string")
    found = defaultdict(list)
    for r in P.profile_extreme_values({"t": df}, 3).orderBy("rank").collect():
        found[r.column_name, r.side].append(r.value)
    assert found["x", "smallest"] == ["0.0", "1.0", "2.0"] and found["x", "largest"] == ["29.0", "28.0", "27.0"]
    assert found["n", "smallest"] == ["-15", "-14", "-13"] and found["t", "largest"] == ["9", "8", "7"]


def test_pair_bins_add_up(spark, sf001):
    tables = {"admissions": profiling.all_tables(spark, sf001)["admissions"]}
    total = Counter()
    for r in P.profile_pair_bins(tables).collect():
        assert 1 <= r.bin_a <= 10 and 1 <= r.bin_b <= 10
        total[r.column_a, r.column_b] += r["count"]
    assert total == {(r.column_a, r.column_b): r.n for r in P.profile_correlations(tables, spearman=False).collect()}


def test_values_without_parent_need_no_join(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "p int")
    for kind in ("long", "string"):
        parent = spark.createDataFrame([(2,), (2,), (None,), (4,)], "id int").select(F.col("id").cast(kind))
        found = D._values_without_parent(child, "p", parent, "id")
        assert sorted(map(tuple, found.collect()), key=str) == [("1", 2), ("3", 1), (None, 1)]
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            found.explain()
        assert "Join" not in plan.getvalue()
