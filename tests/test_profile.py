import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from custodia.operators import profile as P

ROWS = [
    (1, 10.0, "a", True, date(2024, 1, 1), "2024-01-01 10:00:00"),
    (2, 10.0, "b", False, date(2024, 1, 3), "2024-01-02"),
    (3, None, "a", None, None, None),
    (4, -5.5, "", True, date(2024, 1, 3), "2024-01-05T23:59:59Z"),
    (4, -5.5, "", True, date(2024, 1, 3), "2024-01-05T23:59:59Z"),
    (6, 0.0, None, False, date(2024, 2, 1), "2024-02-29 00:00:00"),
    (7, 1e9, "a b\tc\nd 7٣", True, date(2024, 1, 1), "2024-03-01 12:00:00"),
]
SCHEMA = "id long, x double, s string, b boolean, d date, t string"


@pytest.fixture(scope="module")
def tables(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    empty = spark.createDataFrame([], "e int, f string")
    return {"t1": df, "t2": empty}


@pytest.fixture(scope="module")
def pdf():
    return pd.DataFrame(ROWS, columns=["id", "x", "s", "b", "d", "t"])


def test_null_counts_shape_and_completeness(tables):
    nulls = {(r.table_name, r.column_name): r.null_count for r in P.null_counts(tables).collect()}
    assert nulls[("t1", "x")] == 1 and nulls[("t1", "s")] == 1 and nulls[("t2", "e")] == 0
    shape = {r.table_name: (r.row_count, r.column_count, r.column_names) for r in P.table_shape(tables).collect()}
    assert shape["t1"] == (7, 6, ["id", "x", "s", "b", "d", "t"]) and shape["t2"] == (0, 2, ["e", "f"])
    comp = {r.table_name: r for r in P.column_completeness(tables).collect()}
    assert comp["t1"].null_columns == ["x", "s", "b", "d", "t"] and comp["t1"].complete_columns == 1


def test_numeric_matches_pandas(tables, pdf):
    got = {r.column_name: r for r in P.profile_numeric(tables).collect()}
    for col in ("id", "x"):
        s = pdf[col].dropna().astype(float)
        r = got[col]
        m2 = ((s - s.mean()) ** 2).mean()
        assert r.n == len(s) and math.isclose(r.sum, s.sum()) and math.isclose(r.variance, s.var(ddof=1))
        assert math.isclose(r.skewness, ((s - s.mean()) ** 3).mean() / m2 ** 1.5)
        assert math.isclose(r.kurtosis, ((s - s.mean()) ** 4).mean() / m2 ** 2 - 3)
    assert got["x"].zeros == 1 and got["x"].negatives == 2


def test_quantiles_match_numpy(tables, pdf):
    got = {r.column_name: r for r in P.profile_quantiles(tables).collect()}
    for col in ("id", "x"):
        s = pdf[col].dropna().astype(float).to_numpy()
        r = got[col]
        for name, p in (("p05", 5), ("p25", 25), ("p50", 50), ("p75", 75), ("p95", 95)):
            assert math.isclose(getattr(r, name), np.percentile(s, p), rel_tol=1e-12)
        assert math.isclose(r.mad, np.percentile(np.abs(s - np.percentile(s, 50)), 50))
        assert math.isclose(r.iqr, np.percentile(s, 75) - np.percentile(s, 25))
    approx = {r.column_name: r for r in P.approx_profile_quantiles(tables).collect()}
    assert approx["x"].min == -5.5 and approx["x"].max == 1e9


def test_cardinality_types_and_top_values(tables):
    card = {r.column_name: r for r in P.profile_cardinality(tables).where("table_name = 't1'").collect()}
    assert (card["s"].distinct_count, card["s"].unique_count) == (4, 2)
    assert card["x"].distinct_share == 4 / 6
    kinds = {r.column_name: r.kind for r in P.profile_types(tables).collect()}
    assert kinds == {"id": "numeric", "x": "numeric", "s": "categorical", "b": "boolean", "d": "datetime",
                     "t": "datetime", "e": "empty", "f": "empty"}
    top = [(r.rank, r.value, r["count"]) for r in
           P.profile_top_values(tables).where("column_name = 's'").orderBy("rank").collect()]
    assert top == [(1, "", 2), (2, "a", 2), (3, "a b\tc\nd 7٣", 1), (4, "b", 1)]
    approx = {r.column_name: r.approx_distinct for r in P.approx_profile_cardinality(tables).collect()}
    assert approx["s"] == 4 and approx["e"] == 0


def test_top_values_ties_by_code_point(spark):
    df = spark.createDataFrame([("b",), ("a",), ("B",), ("a",), ("b",)], "v string")
    top = [(r.value, r["count"]) for r in P.profile_top_values({"t": df}).orderBy("rank").collect()]
    assert top == [("a", 2), ("b", 2), ("B", 1)]


def test_histogram(spark, tables):
    hist = P.profile_histogram(tables).where("column_name = 'id'").orderBy("bin").collect()
    assert len(hist) == 10 and sum(r["count"] for r in hist) == 7 and hist[-1]["count"] == 1 and hist[0].lower == 1.0
    const = spark.createDataFrame([(5,), (5,), (None,)], "c int")
    rows = P.profile_histogram({"c": const}).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(1, 5.0, 5.0, 2)]


def test_text_counts(tables):
    r = {x.column_name: x for x in P.profile_text(tables).where("table_name = 't1'").collect()}["s"]
    values = [v[2] for v in ROWS if v[2] is not None]
    assert r.n == 6 and r.min_length == 0 and r.max_length == len("a b\tc\nd 7٣")
    assert r.words == sum(len(v.split()) for v in values)
    assert r.digits == 2 and r.whitespace == 4
    assert r.letters + r.digits + r.whitespace + r.other == sum(len(v) for v in values)


def test_datetime_profile(tables):
    got = {x.column_name: x for x in P.profile_datetime(tables).collect()}
    assert got["t"].n == 6 and got["t"].min_ts == datetime(2024, 1, 1, 10) and got["t"].span_days == 60
    assert got["t"].distinct_days == 5 and got["d"].distinct_days == 3


def test_correlations_match_pandas(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 2.0, None), (3.0, 1.0, 7.0), (4.0, 8.0, 7.0), (5.0, 3.0, 7.0), (5.0, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.column_a, r.column_b): r for r in P.profile_correlations({"t": df}).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    for a, b in (("a", "b"), ("a", "c"), ("b", "c")):
        sub = pdf[[a, b]].dropna()
        r = got[(a, b)]
        assert r.n == len(sub)
        assert math.isclose(r.pearson, sub[a].corr(sub[b]), rel_tol=1e-9)
        assert math.isclose(r.spearman, sub[a].rank().corr(sub[b].rank()), rel_tol=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert P.profile_correlations({"t": const}).first().pearson is None


def test_cramers_v_matches_pandas(spark):
    rows = [("x", "p"), ("x", "p"), ("y", "q"), ("y", "p"), ("z", "q"), ("z", "q"), (None, "q")]
    df = spark.createDataFrame(rows, "a string, b string")
    r = P.profile_cramers_v({"t": df}, {"t": ["a", "b"]}).first()
    ct = pd.crosstab(pd.Series([x for x, _ in rows if x]), pd.Series([y for x, y in rows if x]))
    expected = np.outer(ct.sum(1), ct.sum(0)) / ct.values.sum()
    chi2 = ((ct.values - expected) ** 2 / expected).sum()
    assert r.n == 6 and math.isclose(r.chi2, chi2) and math.isclose(r.cramers_v, math.sqrt(chi2 / 6))


def test_missing_patterns_and_duplicates(tables):
    pats = {(r.table_name, tuple(r.null_columns)): r.row_count for r in P.profile_missing_patterns(tables).collect()}
    assert pats[("t1", ())] == 5 and pats[("t1", ("x", "b", "d", "t"))] == 1 and pats[("t1", ("s",))] == 1
    dup = {r.table_name: r for r in P.profile_duplicate_rows(tables).collect()}
    assert (dup["t1"].distinct_rows, dup["t1"].duplicated_values, dup["t1"].extra_copies, dup["t1"].max_copies) == (6, 1, 1, 2)
    assert (dup["t2"].row_count, dup["t2"].max_copies) == (0, 0)


def test_alerts(spark):
    rows = [(i, 7, i % 3 if i % 3 else 0, None if i % 4 == 0 else f"w{i}", "a" if i % 2 else "b", "x" if i % 2 else "y") for i in range(120)]
    df = spark.createDataFrame(rows, "id long, same int, few int, words string, kind string, twin string")
    found = {(r.column_name, r.alert): r for r in P.profile_alerts({"t": df}).collect()}
    assert set(found) == {
        ("id", "unique"), ("same", "constant"), ("few", "zeros"), ("words", "missing"), ("words", "unique"),
        ("words", "high_cardinality"), ("kind", "high_correlation"), ("twin", "high_correlation"),
    }
    assert found["few", "zeros"].value == 40 / 120 and found["words", "missing"].value == 0.25
    assert found["kind", "high_correlation"].related == ["twin"] and found["twin", "high_correlation"].related == ["kind"]


def test_alerts_count_every_value_once(spark, monkeypatch):
    calls, count = [], P._value_counts_ids
    monkeypatch.setattr(P, "_value_counts_ids", lambda *a, **k: calls.append(a) or count(*a, **k))
    df = spark.createDataFrame([(i, "ab"[i % 2], "xy"[i % 2]) for i in range(60)], "id int, a string, b string")
    found = {(r.column_name, r.alert): r.related for r in P.profile_alerts({"t": df}).collect()}
    assert found[("a", "high_correlation")] == ["b"] and ("id", "unique") in found and len(calls) == 1
