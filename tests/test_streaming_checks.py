"""Streamed checks: the same values with and without compactions, stops and repeated batches; bounded storage."""

import os

import pytest

from custodia.streaming import checks as C
from custodia.streaming.jobs import file_stream, run_available

SCHEMA = "id long, parent long, note string"


def rows_of(i):
    """Made-up batches: key 7 comes in several of them, every third row has a note."""
    return [(100 * i + j, j, "x" if j % 3 == 0 else None) for j in range(6)] + ([(7, 50, None)] if i % 2 else [])


@pytest.fixture()
def stream(spark, scratch_dir):
    source, folder = f"{scratch_dir}/source", f"{scratch_dir}/counts"

    def deliver(*batches):
        for i in batches:
            spark.createDataFrame(rows_of(i), SCHEMA).coalesce(1).write.mode("append").parquet(source)
            run_available(C.check_stream(file_stream(spark, source, SCHEMA), folder, "id", {"parent": None}, f"{scratch_dir}/checkpoint"))

    deliver.folder = folder
    return deliver


def checks(spark, folder):
    parents = spark.createDataFrame([(j,) for j in (0, 1, 2, 3, 4, None)], "p long")
    return [tuple(r)[1:4] for r in C.streamed_checks(spark, folder, "t", {"parent": ("p", parents)}).collect()]


def expected(*batches):
    rows = [r for i in batches for r in rows_of(i)]
    ids = [r[0] for r in rows]
    return [("completeness", sum(v is None for r in rows for v in r), 3 * len(rows)),
            ("uniqueness", len({i for i in ids if ids.count(i) > 1}), len(rows)),
            ("fk_parent", sum(r[1] > 4 for r in rows), len(rows))]


def test_compaction_changes_nothing_and_bounds_storage(spark, stream, monkeypatch):
    monkeypatch.setattr(C, "SLOTS", 2)
    stream(0, 1)
    assert checks(spark, stream.folder) == expected(0, 1)
    C.compact(spark, stream.folder)
    C.compact(spark, stream.folder)
    assert checks(spark, stream.folder) == expected(0, 1)
    stream(2, 3, 4, 5, 6)
    assert checks(spark, stream.folder) == expected(*range(7))
    assert sorted(os.listdir(f"{stream.folder}/recent")) == ["0", "1"] and len(os.listdir(f"{stream.folder}/base")) <= 2


def test_stopped_compaction_and_repeated_batch(spark, stream, monkeypatch):
    stream(0, 1)
    C.compact(spark, stream.folder)
    stream(2, 3)
    # A stop leaves a base without the mark of completion, here with rows that must not count.
    for base in ("0", "1"):
        path = f"{stream.folder}/base/{base}"
        if not os.path.exists(path):
            spark.createDataFrame([(99, "key", "7", 5)], C._COUNTS).write.parquet(path)
            os.remove(f"{path}/_SUCCESS")
    assert checks(spark, stream.folder) == expected(0, 1, 2, 3)
    C.compact(spark, stream.folder)
    assert checks(spark, stream.folder) == expected(0, 1, 2, 3)
    # The last batch runs once more, as after a failure before its checkpoint.
    again = spark.createDataFrame(rows_of(3), SCHEMA)
    counts = C.batch_counts(again, "id", {"parent": None}).selectExpr("3L as batch_id", "kind", "value", "n")
    counts.write.mode("overwrite").parquet(f"{stream.folder}/recent/3")
    assert checks(spark, stream.folder) == expected(0, 1, 2, 3)


def test_nothing_received(spark, scratch_dir):
    C.compact(spark, scratch_dir)
    assert [c[1:] for c in checks(spark, scratch_dir)] == [(0, 0)] * 3
