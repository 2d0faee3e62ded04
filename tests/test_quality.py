import pytest
from pyspark.sql import functions as F

from custodia.operators import quality as Q
from custodia.plans import quality as PQ
from custodia.plans.hospital import CLINICAL_TABLES

from oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_checks_match_duckdb(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_same(PQ.hospital_checks(spark, folder), duck(folder, CLINICAL_TABLES), PQ.RUN_CHECKS_SQL)


def test_single_checks_agree_with_batched_plan(spark, odd):
    batched = {(r.table, r.metric): r for r in PQ.hospital_checks(spark, odd).collect()}
    single = (
        PQ.completeness_checks(spark, odd)
        .unionByName(PQ.uniqueness_checks(spark, odd))
        .unionByName(PQ.foreign_key_checks(spark, odd))
        .collect()
    )
    assert len(single) == 36
    for r in single:
        assert batched[(r.table, r.metric)] == r


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_completeness_edges(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert tuple(_one(Q.check_completeness(empty, "t"))[2:]) == (0, 0, 0.0, "PASS")
    ten = spark.createDataFrame([(None if i < 10 else i,) for i in range(100)], "a int")
    assert tuple(_one(Q.check_completeness(ten, "t"))[2:]) == (10, 100, 0.1, "FAIL")
    nine = spark.createDataFrame([(None if i < 9 else i,) for i in range(100)], "a int")
    assert _one(Q.check_completeness(nine, "t")).status == "PASS"
    # Empty text and NaN are values, not nulls.
    blank = spark.createDataFrame([("", float("nan"))], "a string, b double")
    assert _one(Q.check_completeness(blank, "t")).error_count == 0


def test_uniqueness_edges(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,)], "k int")
    assert tuple(_one(Q.check_uniqueness(df, "t", ["k"]))[2:]) == (1, 4, 0.25, "FAIL")
    one_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert _one(Q.check_uniqueness(one_null, "t", ["k"])).status == "PASS"
    two_null = spark.createDataFrame([(1,), (None,), (None,)], "k int")
    assert tuple(_one(Q.check_uniqueness(two_null, "t", ["k"]))[2:]) == (1, 3, 0.3333, "FAIL")
    assert tuple(_one(Q.check_uniqueness(df, "t", ["missing"]))[2:]) == (0, 0, 0.0, "SKIPPED")


def test_foreign_key_edges(spark):
    parent = spark.createDataFrame([(i,) for i in range(100)] + [(1,)], "id int")
    five = spark.createDataFrame([(i if i >= 5 else 1000 + i,) for i in range(100)], "fk int")
    assert _one(Q.check_foreign_key(five, "c", "fk", parent, "id")).status == "PASS"
    six = spark.createDataFrame([(i if i >= 6 else 1000 + i,) for i in range(100)], "fk int")
    r = _one(Q.check_foreign_key(six, "c", "fk", parent, "id"))
    assert (r.metric, r.error_count, r.total, r.status) == ("fk_fk", 6, 100, "FAIL")
    odd_child = spark.createDataFrame([(None,), ("1.0",), ("1",)], "fk string")
    assert _one(Q.check_foreign_key(odd_child, "c", "fk", parent, "id")).error_count == 2
    assert _one(Q.check_foreign_key(odd_child, "c", "nope", parent, "id")).status == "SKIPPED"


def test_run_checks_rules(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1, 1), (2, 3), (3, None)], "cid int, pid int")
    rules = {
        "parent": Q.TableRule(("id",)),
        "child": Q.TableRule(("cid",), (Q.ForeignKey("pid", "parent", "id"), Q.ForeignKey("pid", "absent", "id"))),
    }
    rows = {(r.table, r.metric): r for r in Q.run_checks({"parent": parent, "child": child}, rules).collect()}
    assert set(rows) == {("parent", "completeness"), ("parent", "uniqueness"), ("child", "completeness"),
                         ("child", "uniqueness"), ("child", "fk_pid")}
    assert rows[("child", "fk_pid")].error_count == 2
    empty = spark.createDataFrame([], "cid int, pid int")
    rows = {(r.table, r.metric): r for r in Q.run_checks({"parent": parent, "child": empty}, rules).collect()}
    assert tuple(rows[("child", "fk_pid")])[2:] == (0, 0, 0.0, "PASS")
    assert tuple(rows[("child", "completeness")])[2:] == (0, 0, 0.0, "PASS")


def test_rate_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 32), (3, 20000), (1, 3), (2, 3)], "e long, t long")
    from custodia.functions.numbers import ratio_half_up
    got = [r[0] for r in df.select(ratio_half_up(F.col("e"), F.col("t"))).collect()]
    assert got == [0.0313, 0.0002, 0.3333, 0.6667]
