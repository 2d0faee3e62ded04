from datetime import date, datetime, timezone

import pytest

from custodia.operators import runlog as L
from custodia.operators.protect import Policy
from custodia.sources import csv as C
from custodia.streaming import jobs as S

UTC = timezone.utc


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, layer, status, None, None, ts) for i, layer, status, ts in rows], L.EVENT_SCHEMA)


def test_calendar_rules(spark):
    ev = _events(spark, [
        (1, "dwh", "running", datetime(2024, 2, 19, 9, tzinfo=UTC)),
        (2, "dwh", "running", datetime(2024, 2, 20, 9, tzinfo=UTC)),
        (3, "dwh", "failed", datetime(2024, 2, 21, 9, tzinfo=UTC)),
        (4, "dwh", "success", datetime(2024, 2, 10, 9, tzinfo=UTC)),
        (4, "dwh", "success", datetime(2024, 2, 10, 9, tzinfo=UTC)),
        (5, "dwh", "failed", datetime(2024, 2, 10, 23, 59, 59, tzinfo=UTC)),
    ])
    cal = {r.day: r for r in L.run_calendar(ev, 2024, 2, date(2024, 2, 20)).collect()}
    assert len(cal) == 29
    assert (cal[19].status, cal[20].status, cal[21].status) == ("success", "running", "upcoming")
    assert (cal[10].status, cal[10].run_count, cal[11].status) == ("failed", 2, "none")
    assert L.run_calendar(ev, 2024, 2, date(2024, 2, 22)).where("day = 22").first().status == "scheduled_today"


def test_windows_recent_and_summary(spark):
    start, end = datetime(2024, 3, 1, tzinfo=UTC), datetime(2024, 4, 1, tzinfo=UTC)
    ev = _events(spark, [
        (1, "a", "success", start), (2, "a", "failed", end), (3, "a", "success", datetime(2024, 3, 5, tzinfo=UTC)),
        (9, "a", "success", datetime(2024, 3, 2, tzinfo=UTC)),   # late: smaller time than id 3
        (9, "a", "success", datetime(2024, 3, 2, tzinfo=UTC)),
    ])
    assert [(r.position, r.id) for r in L.events_between(ev, start, end).collect()] == [(1, 1), (2, 9), (3, 3)]
    assert [r.id for r in L.recent_events(ev, 2).orderBy("position").collect()] == [2, 3]
    s = L.run_summary(ev, date(2024, 3, 5)).first()
    assert (s.total_runs, s.success_rate, s.runs_today, s.failures) == (4, 75.0, 1, 1)
    empty = L.run_summary(spark.createDataFrame([], L.EVENT_SCHEMA), date(2024, 3, 5)).first()
    assert (empty.total_runs, empty.success_rate) == (0, 0.0)


def test_append_events_continue_ids(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    first = L.append_events(spark, log, [("quality", "success", "ok", 1.5), ("dwh", "running", None, None)])
    assert [r.id for r in first.orderBy("id").collect()] == [1, 2]
    second = L.append_events(spark, log, [("security", "failed", "no answer", None)])
    assert [r.id for r in second.collect()] == [3] and L.read_log(spark, log).count() == 3


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Awkward text made up for the test: quotes, commas, line breaks, blanks and non-ASCII.
    rows = [(1, 'He said "hi", then left', None), (2, "line one\nline two\r\nthree", " padded "),
            (3, "", "007"), (4, "ünïcødé, ✓", "")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    C.write_csv(df, f"{scratch_dir}/out")
    C.write_csv(df, f"{scratch_dir}/out")
    back = {r.id: r for r in C.read_csv(spark, f"{scratch_dir}/out", schema=df.schema).collect()}
    assert len(back) == 4 and back[1].a == rows[0][1] and back[2].a == rows[1][1] and back[2].b == " padded "
    assert back[3].a is None and back[4].b is None and back[4].a == "ünïcødé, ✓"
    landed = C.land_raw(spark, f"{scratch_dir}/out", "t", f"{scratch_dir}/raw")
    assert dict(landed.dtypes)["id"] == "string" and {r.b for r in landed.collect()} >= {"007"}
    assert landed.select("source_file").distinct().count() >= 1


def test_table_dir(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        C.list_csv_files(spark, f"{scratch_dir}/missing")
    spark.createDataFrame([(1, "x")], "a int, b string").coalesce(1).write.option("header", True).csv(f"{scratch_dir}/d/t1.csv")
    spark.createDataFrame([("note",)], "value string").write.text(f"{scratch_dir}/d/notes.txt")
    got = [(r.table_name, r.row_count, r.column_count) for r in C.table_dir_summary(spark, f"{scratch_dir}/d").collect()]
    assert got == [("t1", 1, 2)]


def test_secure_stream_survives_restart(spark, scratch_dir):
    schema = "id long, phone string, national_id string"
    src = f"{scratch_dir}/src"
    key = "AAECAwQFBgcICQoLDA0ODxAREhMUFRYXGBkaGxwdHh8="
    policy = Policy(masked=("phone",), encrypted=("national_id",))

    def start():
        return S.secure_stream(S.file_stream(spark, src, schema), policy, key, f"{scratch_dir}/out", f"{scratch_dir}/cp")

    spark.createDataFrame([(i, f"555-{i}", f"N{i}") for i in range(5)], schema).coalesce(2).write.mode("append").parquet(src)
    S.run_available(start())
    spark.createDataFrame([(i, f"555-{i}", f"N{i}") for i in range(5, 8)] + [(1, "555-1", "N1")], schema).write.mode(
        "append").parquet(src)
    S.run_available(start())
    S.run_available(start())
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert out.count() == 9 and out.where("phone = '55****'").count() == 9


def test_event_stream_appends_each_id_once(spark, scratch_dir):
    src = f"{scratch_dir}/src"

    def start():
        return S.append_events_stream(S.file_stream(spark, src, L.EVENT_SCHEMA), f"{scratch_dir}/log", f"{scratch_dir}/cp")

    t = datetime(2024, 1, 1, tzinfo=UTC)
    _events(spark, [(1, "a", "success", t), (2, "a", "success", t), (2, "a", "success", t)]).write.parquet(src)
    S.run_available(start())
    _events(spark, [(2, "a", "success", t), (3, "a", "failed", datetime(2023, 1, 1, tzinfo=UTC))]).write.mode(
        "append").parquet(src)
    S.run_available(start())
    assert sorted(r.id for r in L.read_log(spark, f"{scratch_dir}/log").collect()) == [1, 2, 3]
