"""Hourly refreshes of a small made-up hospital: queue, stable keys, stops midway, and the dashboard's figures."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from custodia.operators import facts
from custodia.plans import refresh

START = datetime(2026, 2, 1, tzinfo=timezone.utc)
PATIENT = "patient_id long, first_name string, last_name string, date_of_birth string, gender string, phone string, address string"
ADMISSION = "admission_id long, admission_date string, discharge_date string, total_cost int, patient_id long, room_id long, bed_id long, diagnosis string"
APPOINTMENT = "appointment_id long, appointment_date string, status string, no_show boolean, patient_id long, doctor_id long"


@pytest.fixture()
def hospital(spark):
    make = spark.createDataFrame
    patients = [(i, f"Name{i}", "X", "1990-01-01", "F", None, f"Street {i}") for i in range(1, 7)]
    admissions = [
        (1, "2026-01-03 10:00:00", "2026-01-05 09:00:00", 100, 1, 1, 1, None),
        (2, "2026-01-09T23:30:00", None, None, 1, 1, 2, None),
        (3, "2026-01-10 00:00:00", "2026-01-08 00:00:00", 50, 5, 2, 3, "flu"),  # leaves before it begins
        (4, "2026-02-01 00:00:00", "2026-02-02 00:00:00", 7, 6, 9, 3, None),  # no such room
        (5, "2026-02-01 00:00:00", "2026-02-11 00:00:00", 7, 77, 1, 1, None),  # no such patient
    ]
    appointments = [
        (1, "2026-01-03", "Completed", False, 1, 1), (1, "2026-01-03", "Completed", False, 1, 1), (2, "2026-01-20", "No-Show", True, 2, 1),
        (3, "2026-01-21", None, None, 5, 1), (4, "2026-01-21", None, True, 5, 2), (5, "2026-01-21", None, True, 5, None),
    ]
    return {
        "patients": make(patients, PATIENT), "admissions": make(admissions, ADMISSION), "appointments": make(appointments, APPOINTMENT),
        "notifications": make([(1, "hello", 1)], "notification_id long, message string, appointment_id long"),
        "rooms": make([(1, 10, "ICU", 2, 1), (2, 11, " icu ", 1, 1)], "room_id long, room_number int, type string, capacity int, floor int"),
        "beds": make([(1, "B1", 1), (2, "B2", 1), (3, "B1", 2)], "bed_id long, bed_number string, room_id long"),
        "doctors": make([(1, "A", "B", "Cardiology", 1)], "doctor_id long, first_name string, last_name string, specialization string, department_id long"),
        "equipment": make([(1, "Scanner", "ok", 1), (2, "Lamp", "ok", 1)], "equipment_id long, name string, status string, department_id long"),
        "departments": make([(1, "Heart", 1)], "department_id long, department_name string, floor_number int"),
        "nurses": make([(1, "N", 1)], "nurse_id long, name string, department_id long"),
    }


def without(tables, patients=(), admissions=(), appointments=()):
    gone = {"patients": patients, "admissions": admissions, "appointments": appointments}
    return {n: df.where(~df[df.columns[0]].isin(*gone[n])) if gone.get(n) else df for n, df in tables.items()}


def content(spark, root):
    warehouse = refresh.read_warehouse(spark, root)
    waiting = {t: {(r[0], r.reject_reason, r.first_tried) for r in facts.waiting_rows(spark, f"{root}/{t}").collect()} for t in ("admissions", "appointments")}
    return {t: sorted(map(repr, df.collect())) for t, df in warehouse.items()}, waiting


def test_rejected_rows_are_tried_again(spark, hospital, scratch_dir):
    hours = [START + timedelta(hours=h) for h in range(4)]
    refresh.refresh_warehouse(without(hospital, patients=[5]), scratch_dir, hours[0])
    old, waiting = content(spark, scratch_dir)
    naive = [h.replace(tzinfo=None) for h in hours]
    assert {(i, why) for i, why, _ in waiting["admissions"]} == {
        (3, "no patient_key for patient_id"), (5, "no patient_key for patient_id"), (4, "no location_key for room_id")}
    assert {i for i, _, _ in waiting["appointments"]} == {3, 4, 5}

    # The second load brings the patient, but not the admission that waits for them.
    refresh.refresh_warehouse(without(hospital, admissions=[3]), scratch_dir, hours[1])
    new, waiting = content(spark, scratch_dir)
    loads = {(r.fact, r.id): (r.patient_id, r.load_date) for r in refresh.facts_by_load(refresh.read_warehouse(spark, scratch_dir)).collect()}
    assert loads == {
        ("admission", 1): (1, naive[0]), ("admission", 2): (1, naive[0]), ("admission", 3): (5, naive[1]),
        ("appointment", 1): (1, naive[0]), ("appointment", 2): (2, naive[0]), ("appointment", 3): (5, naive[1])}
    assert all(set(old[t]) <= set(new[t]) for t in old)
    assert waiting == {
        "admissions": {(4, "no location_key for room_id", naive[0]), (5, "no patient_key for patient_id", naive[0])},
        "appointments": {(i, "no healthcare_key for doctor_id", naive[0]) for i in (4, 5)}}

    refresh.refresh_warehouse(hospital, scratch_dir, hours[2])
    assert content(spark, scratch_dir) == (new, waiting)


def stops_at(monkeypatch, number):
    """Let the given one of the writes of fact loads fail, as if the machine had stopped before it."""
    calls = []

    def failing(original):
        def call(*args, **kwargs):
            calls.append(original)
            if len(calls) == number:
                raise KeyboardInterrupt
            return original(*args, **kwargs)
        return call

    monkeypatch.setattr(facts, "stored", failing(facts.stored))
    monkeypatch.setattr(facts, "write_snapshot", failing(facts.write_snapshot))


def test_a_stopped_refresh_can_be_repeated(spark, hospital, scratch_dir, monkeypatch):
    """The stop comes after the admissions were added and before their queue is written."""
    whole, broken = f"{scratch_dir}/whole", f"{scratch_dir}/broken"
    for root in (whole, broken):
        refresh.refresh_warehouse(without(hospital, patients=[5], appointments=[2]), root, START)
    later = START + timedelta(hours=1)
    refresh.refresh_warehouse(hospital, whole, later)
    with monkeypatch.context() as patch:
        stops_at(patch, 2)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_warehouse(hospital, broken, later)
    refresh.refresh_warehouse(hospital, broken, later)
    assert content(spark, broken) == content(spark, whole)


@pytest.mark.parametrize("number", [1, 2])
def test_a_stopped_fact_load_can_be_repeated(spark, scratch_dir, monkeypatch, number):
    def load(rows, places):
        dimension = spark.createDataFrame(places, "place long, place_key long")
        lookup = facts.Lookup(dimension, {"place": "place"}, "place_key")
        arrived = spark.createDataFrame(rows, "id long, place long")
        found = facts.load_facts(arrived, scratch_dir, "id", [lookup], {n: facts.F.col(n) for n in ("id", "place_key")}, START)
        return sorted(tuple(r)[:2] for r in found.collect())

    assert load([(1, 1), (2, 2), (3, 3)], [(1, 10)]) == [(1, 10)]
    with monkeypatch.context() as patch:
        stops_at(patch, number)
        with pytest.raises(KeyboardInterrupt):
            load([(4, 1)], [(1, 10), (2, 20)])
    assert load([(4, 1)], [(1, 10), (2, 20)]) == [(1, 10), (2, 20), (4, 10)]
    assert [r.id for r in facts.waiting_rows(spark, scratch_dir).collect()] == [3]


def test_rows_without_key_and_clashing_rows(spark, scratch_dir):
    dimension = spark.createDataFrame([(1, 10)], "place long, place_key long")
    lookup = facts.Lookup(dimension, {"place": "place"}, "place_key")
    load = lambda rows: facts.load_facts(
        spark.createDataFrame(rows, "id long, place long"), scratch_dir, "id", [lookup], {"id": facts.F.col("id"), "place_key": facts.F.col("place_key")}, START)
    assert [tuple(r)[:2] for r in load([(1, 1), (1, 1), (None, 1), (None, 2), (None, 2)]).collect()] == [(1, 10)]
    assert sorted((r.place, r.reject_reason) for r in facts.waiting_rows(spark, scratch_dir).collect()) == [(1, "no id"), (2, "no id")]
    with pytest.raises(Exception, match="different rows share id 2"):
        load([(2, 1), (2, 2)])
    assert load([]).count() == 1


def test_dashboard_figures(spark, hospital, scratch_dir):
    from datetime import date
    refresh.refresh_warehouse(hospital, scratch_dir, START)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in refresh.dashboard_figures(refresh.read_warehouse(spark, scratch_dir)).collect()}
    assert found == {
        (date(2026, 1, 1), "admissions", "icu"): (3, 2, Decimal("150.00"), 2.0, None),
        (date(2026, 1, 1), "appointments", "cardiology"): (3, 3, None, None, 0.5)}
