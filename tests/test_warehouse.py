from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.operators import warehouse as W
from custodia.plans.warehouse import location_view, healthcare_view, appointments_view
from custodia.sources.sinks import append_load, truncate_load

T1 = datetime(2026, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2026, 2, 1, tzinfo=timezone.utc)
SPEC = W.DimensionSpec(key="k", business_key=("id",), type1=("phone",), type2=("addr",), fixed=("name",))


def test_conform_rejects_rows_that_do_not_convert(spark):
    df = spark.createDataFrame([
        (1, "2024-02-29 10:00:00", "5"), (2, "2023-02-29", "7"), (3, "2024-01-01T08:00:00Z", "12****"),
        (4, None, None), (5, " 2024-01-01", "1"), (6, "2024-01-01 24:00:00", "2"), (7, "2024-03-01", "1" * 20),
    ], "id int, ts string, cost string")
    targets = [W.Target("id", "id"), W.Target("ts", "ts", "timestamp"), W.Target("cost", "cost", "cast", "decimal(18,2)")]
    good, bad = W.conform(df, targets, "reject")
    got = {r.id: r for r in good.collect()}
    assert sorted(got) == [1, 4]
    assert got[1].cost == Decimal("5.00") and got[4].ts is None
    reasons = {int(r.id): r.reject_reason for r in bad.collect()}
    assert sorted(reasons) == [2, 3, 5, 6, 7] and "cost" in reasons[3] and "ts" in reasons[2]
    assert good.count() + bad.count() == df.count()
    strict, _ = W.conform(df, targets, "fail")
    with pytest.raises(Exception):
        strict.collect()


def _dim_after_two_batches(spark):
    b1 = spark.createDataFrame([
        (1, "Ann", "p1", "a1"), (2, "Bob", "p2", "a2"), (3, "Cy", "p3", "a3"), (4, "Di", None, "a4"),
        (5, "Ed", "p5", "a5")], "id long, name string, phone string, addr string")
    holders = spark.createDataFrame([(6,)], "id long")
    first = W.initial_load(b1, SPEC, T1, inferred_keys=holders)
    b2 = spark.createDataFrame([
        (1, "Ann", "p1#", "a1"),      # type 1
        (2, "Bob", "p2#", "a2#"),     # type 1 and type 2 together: one new version
        (3, "Cy#", "p3", "a3"),       # fixed: ignored
        (4, "Di", "p4", "a4"),        # null to a value: a change (type 1)
        (5, "Ed", "p5", "a5"),        # unchanged
        (6, "Fay", "p6", "a6"),       # inferred: filled in place
        (7, "Gus", "p7", "a7"),       # new
        (7, "Gus", "p7", "a7"),       # exact repeat collapses
    ], "id long, name string, phone string, addr string")
    return first, b2


def test_scd_classify_and_apply(spark):
    first, b2 = _dim_after_two_batches(spark)
    assert [(r.id, r.k, r.is_inferred) for r in first.orderBy("k").collect()] == [
        (1, 1, False), (2, 2, False), (3, 3, False), (4, 4, False), (5, 5, False), (6, 6, True)]
    changes = {r.id: r.change for r in W.scd_classify(W.one_per_key(b2, SPEC), first, SPEC).collect()}
    assert changes == {1: "type1", 2: "type2", 3: "fixed", 4: "type1", 5: "unchanged", 6: "inferred", 7: "new"}
    after = W.apply_changes(first, b2, SPEC, T2)
    rows = {(r.k): r for r in after.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert rows[1].phone == "p1#" and rows[1].start_date.year == 2026 and rows[1].end_date is None
    assert rows[2].is_current is False and rows[2].phone == "p2" and rows[2].end_date is not None
    new2 = [r for r in rows.values() if r.id == 2 and r.is_current][0]
    assert (new2.phone, new2.addr, new2.k) == ("p2#", "a2#", 7)       # keys continue in id order
    assert rows[3].name == "Cy" and rows[4].phone == "p4"
    assert (rows[6].name, rows[6].is_inferred, rows[6].start_date.month) == ("Fay", False, 1)
    assert [r.k for r in rows.values() if r.id == 7] == [8]
    # Each key has exactly one open version, and replaying the batch changes nothing.
    assert after.groupBy("id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).where("c != 1").count() == 0
    again = W.apply_changes(after, b2, SPEC, datetime(2026, 3, 1, tzinfo=timezone.utc))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))


def test_conflicting_rows_for_one_key_stop_the_load(spark):
    first, _ = _dim_after_two_batches(spark)
    bad = spark.createDataFrame([(1, "Ann", "x", "a1"), (1, "Ann", "y", "a1")], "id long, name string, phone string, addr string")
    with pytest.raises(Exception):
        W.apply_changes(first, bad, SPEC, T2).collect()
    picked = W.apply_changes(first, bad, SPEC, T2, order_by="greatest").where("id = 1 AND is_current").first()
    assert picked.phone == "y"


def test_lookup_key_keeps_rows_and_rejects_misses(spark):
    dim = spark.createDataFrame([(1, 10, True), (2, 10, True), (3, 11, False), (4, 11, True), (5, 12, True)],
                                "key long, room long, is_current boolean")
    facts = spark.createDataFrame([(100, 10), (101, 11), (102, 13), (103, None), (104, 10)], "fid int, room long")
    matched, rejected = W.lookup_key(facts, dim, {"room": "room"}, "key")
    assert {r.fid: r.key for r in matched.collect()} == {100: 1, 101: 4, 104: 1}
    assert sorted(r.fid for r in rejected.collect()) == [102, 103]


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    ids = spark.createDataFrame([(i * 7 % 1000,) for i in range(1000)], "id long").distinct()
    a = {r.id: r.k for r in W.assign_surrogate_keys(ids.repartition(1), ["id"], "k", 1000).collect()}
    b = {r.id: r.k for r in W.assign_surrogate_keys(ids.repartition(13), ["id"], "k", 1000).collect()}
    assert a == b and sorted(a.values()) == list(range(1001, 2001))


def test_views(spark):
    rooms = spark.createDataFrame([(1, 101, "ICU", 2, 1), (2, 102, "Normal", 1, 2), (3, 103, "icu", 1, 1)],
                                  "room_id long, room_number int, type string, capacity int, floor int")
    beds = spark.createDataFrame([(1, "B1", 1), (2, "B2", 1), (3, "3D", 9)], "bed_id long, bed_number string, room_id long")
    loc = {r.bed_id: r for r in location_view(rooms, beds).collect()}
    assert sorted(loc) == [1, 2] and loc[1].room_number == "101"
    deps = spark.createDataFrame([(1, "Cardio ", 3)], "department_id long, department_name string, floor_number int")
    docs = spark.createDataFrame([(1, "A", None, "x", 1), (2, None, None, "y", 1), (3, "C", "D", "z", 9)],
                                 "doctor_id long, first_name string, last_name string, specialization string, department_id long")
    eq = spark.createDataFrame([(10, "Bed", "Operational", 1), (11, "Pump", "Out", None)],
                               "equipment_id long, name string, status string, department_id long")
    nurses = spark.createDataFrame([(5, "N5", 1), (4, "N4", 1), (1, "N1", None)], "nurse_id long, name string, department_id long")
    hv = {r.doctor_id: r for r in healthcare_view(docs, eq, deps, nurses).collect()}
    assert sorted(hv) == [1, 2] and hv[1].doctor_name == "A" and hv[2].doctor_name is None
    assert (hv[1].nurse_id, hv[1].nurse_name, hv[1].department_name) == (4, "N4", "Cardio ")
    appts = spark.createDataFrame([(1, "2024-01-02", "Done", False, 7, 8), (1, "2024-01-02", "Done", False, 7, 8),
                                   (2, "2024-01-03T00:00:00Z", None, None, 7, 8)],
                                  "appointment_id long, appointment_date string, status string, no_show boolean, patient_id long, doctor_id long")
    notes = spark.createDataFrame([(1, "first", 1), (2, None, 1), (3, "x", 9), (3, "x", 9)],
                                  "notification_id long, message string, appointment_id long")
    av = {r.appointment_id: r for r in appointments_view(appts, notes).collect()}
    assert sorted(av) == [1, 2] and av[1].sms_received is None and av[2].sms_received is None
    assert av[2].appointment_date == datetime(2024, 1, 3)


def test_load_modes(spark, scratch_dir):
    src = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "id int, v string")
    spark.createDataFrame([(99, "old")], "id int, v string").write.parquet(f"{scratch_dir}/t")
    assert sorted(r.id for r in truncate_load(src, f"{scratch_dir}/t").collect()) == list(range(10))
    spark.createDataFrame([(0, "kept")], "id int, v string").write.parquet(f"{scratch_dir}/a")
    append_load(src, f"{scratch_dir}/a", ["id"])
    out = append_load(src, f"{scratch_dir}/a", ["id"]).collect()
    assert len(out) == 10 and [r.v for r in out if r.id == 0] == ["kept"]
