"""Key rotation of a small secured zone, stopped at every step and run again."""

import pytest
from pyspark.sql import functions as F

from custodia.functions import fernet
from custodia.operators import protect as X
from custodia.operators import rotation as R

# Made-up values.
ROWS = [(1, "A-1", "flu"), (2, None, "cold"), (2, None, "cold"), (3, "A-3", None), (4, "", "größe\nx")]
OLD, NEW = fernet.new_key(), fernet.new_key()
ENCRYPTED = {"people": ["code", "note"], "stays": ["note"]}


@pytest.fixture()
def zone(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, "id long, code string, note string")
    for table, columns in ENCRYPTED.items():
        X.encrypt_columns(rows, columns, OLD).write.parquet(f"{scratch_dir}/{table}")
    return scratch_dir


def texts(spark, zone, table, keys):
    rows = R.read_secured(spark, zone, table)
    opened = [R.decrypt_any(F.col(c), keys).alias(c) if c in ENCRYPTED[table] else c for c in ("code", "note")]
    return sorted(map(repr, rows.select("id", *opened).collect()))


def test_counts_and_values(spark, zone):
    people = spark.read.parquet(f"{zone}/people").collect()
    changed = [(r.id, r.code, r.note) for r in people if r.id != 4] + [
        (4, "plain text", X.encrypt_columns(spark.createDataFrame([("done",)], "v string"), ["v"], NEW).first().v)]
    spark.createDataFrame(changed, "id long, code string, note string").write.mode("overwrite").parquet(f"{zone}/people")
    report = R.rotate_key(spark, zone, {"people": ["code", "note"]}, OLD, NEW)
    assert [tuple(r) for r in report.collect()] == [("people", "code", 2, 0, 1, 2), ("people", "note", 3, 1, 0, 1)]
    rows = {r.id: r for r in R.read_secured(spark, zone, "people").select(
        "id", "code", fernet.decrypt(F.col("note"), NEW).alias("note"), fernet.decrypt(F.col("note"), OLD).alias("old")).collect()}
    assert rows[4].code == "plain text" and rows[4].note == "done" and rows[1].note == "flu"
    assert all(r.old is None for r in rows.values())
    before = sorted(map(repr, spark.read.parquet(f"{zone}/people").collect()))
    assert [r.rotated for r in R.rotate_key(spark, zone, {"people": ["code", "note"]}, OLD, NEW).collect()] == [0, 0]
    assert sorted(map(repr, spark.read.parquet(f"{zone}/people").collect())) == before


@pytest.mark.parametrize("stop", range(6))
def test_stopped_and_repeated(spark, zone, monkeypatch, stop):
    """A table is rewritten, readers move to the copy and back, and the copy goes: the run stops before each step."""
    expected = {t: texts(spark, zone, t, [OLD]) for t in ENCRYPTED}
    calls = []

    def failing(original):
        def call(*args):
            calls.append(original)
            if len(calls) > stop:
                raise KeyboardInterrupt
            return original(*args)
        return call

    with monkeypatch.context() as patch:
        patch.setattr(R, "_move", failing(R._move))
        patch.setattr(R, "remove_written", failing(R.remove_written))
        with pytest.raises(KeyboardInterrupt):
            R.rotate_key(spark, zone, ENCRYPTED, OLD, NEW)
    for table in ENCRYPTED:
        if table in R._places(spark, zone):
            # The machine may also have stopped while the table was written under its own name.
            spark.read.parquet(f"{zone}/{R._places(spark, zone)[table]}").limit(1).write.mode("overwrite").parquet(f"{zone}/{table}")
        # Every table is wholly readable under one of the keys.
        assert expected[table] in (texts(spark, zone, table, [OLD]), texts(spark, zone, table, [NEW]))
    R.rotate_key(spark, zone, ENCRYPTED, OLD, NEW)
    assert {t: texts(spark, zone, t, [NEW]) for t in ENCRYPTED} == expected
    assert R._places(spark, zone) == {}
