"""Profiles of the example tables against straightforward pandas computations of the same rules."""

import math
import re
import unicodedata
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from custodia.plans import profiling as PP
from custodia.plans.hospital import ALL_TABLES

DT = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})Z?)?$")


@pytest.fixture(scope="module")
def frames(sf001):
    return {t: pq.read_table(f"{sf001}/{t}.parquet").to_pandas() for t in ALL_TABLES}


@pytest.fixture(scope="module")
def arrow_types(sf001):
    return {t: {f.name: str(f.type) for f in pq.read_schema(f"{sf001}/{t}.parquet")} for t in ALL_TABLES}


def _is_dt(s):
    m = DT.match(s)
    if not m:
        return False
    try:
        datetime.strptime(m.group(1) + " " + (m.group(2) or "00:00:00"), "%Y-%m-%d %H:%M:%S")
        return True
    except ValueError:
        return False


def _numeric(t):
    return t.startswith(("int", "uint", "double", "float", "decimal"))


def test_types(spark, sf001, frames, arrow_types):
    got = {(r.table_name, r.column_name): (r.kind, r.distinct_count) for r in PP.profile_types(spark, sf001).collect()}
    for t, df in frames.items():
        for c in df.columns:
            vals = df[c].dropna()
            at = arrow_types[t][c]
            n_distinct = vals.astype(str).nunique() if at != "bool" else vals.nunique()
            if len(vals) == 0:
                kind = "empty"
            elif _numeric(at):
                kind = "numeric"
            elif at == "bool":
                kind = "boolean"
            elif at.startswith(("date", "timestamp")):
                kind = "datetime"
            elif all(_is_dt(v) for v in vals):
                kind = "datetime"
            elif all(v.startswith(("http://", "https://")) for v in vals):
                kind = "url"
            elif vals.nunique() <= 50:
                kind = "categorical"
            else:
                kind = "text"
            assert got[(t, c)] == (kind, n_distinct), (t, c)


def _text(v, at):
    if at == "bool":
        return "true" if v else "false"
    if at.startswith("date"):
        return v.isoformat()
    if at.startswith("timestamp"):
        ts = pd.Timestamp(v).tz_convert("UTC") if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        base = ts.strftime("%Y-%m-%d %H:%M:%S")
        return base + (f".{ts.microsecond:06d}" if ts.microsecond else "")
    if at.startswith(("int", "uint")):
        return str(int(v))
    if at.startswith(("double", "float")):
        return repr(float(v))
    return str(v)


def test_top_values(spark, sf001, frames, arrow_types):
    got = {}
    for r in PP.profile_top_values(spark, sf001).collect():
        got.setdefault((r.table_name, r.column_name), []).append((r.rank, r.value, r["count"]))
    for t, df in frames.items():
        for c in df.columns:
            vals = [_text(v, arrow_types[t][c]) for v in df[c].dropna()]
            if not vals:
                assert (t, c) not in got
                continue
            counts = pd.Series(vals).value_counts()
            ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:10]
            assert sorted(got[(t, c)]) == [(i + 1, v, n) for i, (v, n) in enumerate(ranked)], (t, c)


def test_text(spark, sf001, frames, arrow_types):
    got = {(r.table_name, r.column_name): r for r in PP.profile_text(spark, sf001).collect()}
    for t, df in frames.items():
        for c in df.columns:
            if arrow_types[t][c] not in ("string", "large_string"):
                continue
            vals = list(df[c].dropna())
            r = got[(t, c)]
            assert r.n == len(vals)
            if vals:
                assert (r.min_length, r.max_length) == (min(map(len, vals)), max(map(len, vals)))
                assert math.isclose(r.mean_length, sum(map(len, vals)) / len(vals))
            text = "".join(vals)
            letters = sum(unicodedata.category(ch).startswith("L") for ch in text)
            digits = sum(unicodedata.category(ch) == "Nd" for ch in text)
            assert (r.letters, r.digits) == (letters, digits), (t, c)
            assert r.words == sum(len(v.split()) for v in vals), (t, c)
            assert r.letters + r.digits + r.whitespace + r.other == len(text)


def test_histogram_and_numeric_summary(spark, sf001, frames, arrow_types):
    hist = {}
    for r in PP.profile_histogram(spark, sf001).collect():
        hist.setdefault((r.table_name, r.column_name), {})[r.bin] = r["count"]
    for t, df in frames.items():
        for c in df.columns:
            at = arrow_types[t][c]
            if at.startswith("date"):
                x = np.array([(v - datetime(1970, 1, 1).date()).days for v in df[c].dropna()], dtype=float)
            elif at.startswith("timestamp"):
                x = np.array([pd.Timestamp(v).value // 1000 for v in df[c].dropna()], dtype=float)
            elif _numeric(at):
                x = df[c].dropna().astype(float).to_numpy()
            else:
                continue
            if len(x) == 0:
                assert (t, c) not in hist
                continue
            a, b = x.min(), x.max()
            if a == b:
                assert hist[(t, c)] == {1: len(x)}
                continue
            w = (b - a) / 10
            bins = np.minimum(np.floor((x - a) / w) + 1, 10).astype(int)
            expected = {i: int((bins == i).sum()) for i in range(1, 11)}
            assert hist[(t, c)] == expected, (t, c)


def test_correlations(spark, sf001, frames, arrow_types):
    got = {(r.table_name, r.column_a, r.column_b): r for r in PP.profile_correlations(spark, sf001).collect()}
    for t, df in frames.items():
        nums = [c for c in df.columns if _numeric(arrow_types[t][c])]
        for i, a in enumerate(nums):
            for b in nums[i + 1:]:
                sub = df[[a, b]].dropna().astype(float)
                r = got[(t, a, b)]
                assert r.n == len(sub)
                if len(sub) < 2 or sub[a].nunique() < 2 or sub[b].nunique() < 2:
                    assert r.pearson is None and r.spearman is None
                    continue
                assert math.isclose(r.pearson, sub[a].corr(sub[b]), rel_tol=1e-6, abs_tol=1e-9), (t, a, b)
                assert math.isclose(r.spearman, sub[a].rank().corr(sub[b].rank()), rel_tol=1e-6, abs_tol=1e-9)


def test_missing_patterns_shape_completeness(spark, sf001, frames):
    pats = {(r.table_name, tuple(r.null_columns)): r.row_count for r in PP.profile_missing_patterns(spark, sf001).collect()}
    for t, df in frames.items():
        expected = df.isna().apply(lambda row: tuple(c for c in df.columns if row[c]), axis=1).value_counts()
        assert {k: v for (tt, k), v in pats.items() if tt == t} == dict(expected), t
    comp = {r.table_name: r for r in PP.column_completeness(spark, sf001).collect()}
    shape = {r.table_name: r for r in PP.table_shape(spark, sf001).collect()}
    for t, df in frames.items():
        with_nulls = [c for c in df.columns if df[c].isna().any()]
        assert comp[t].null_columns == with_nulls and comp[t].complete_columns == len(df.columns) - len(with_nulls)
        assert (shape[t].row_count, shape[t].column_names) == (len(df), list(df.columns))


def test_approx_cardinality_and_quantiles(spark, sf001, frames, arrow_types):
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in PP.approx_profile_cardinality(spark, sf001).collect()}
    for t, df in frames.items():
        for c in df.columns:
            exact = df[c].dropna().astype(str).nunique() if arrow_types[t][c] != "bool" else df[c].dropna().nunique()
            if exact <= 100:
                assert approx[(t, c)] == exact, (t, c)
            else:
                assert abs(approx[(t, c)] - exact) <= 0.05 * exact, (t, c)
    q = {(r.table_name, r.column_name): r for r in PP.approx_profile_quantiles(spark, sf001).collect()}
    for (t, c), r in q.items():
        x = np.sort(frames[t][c].dropna().astype(float).to_numpy())
        n = len(x)
        for name, p in (("p05", .05), ("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95)):
            v = getattr(r, name)
            lo, hi = np.searchsorted(x, v, "left") + 1, np.searchsorted(x, v, "right")
            assert v in x and lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (t, c, name)


def test_datetime_profile(spark, sf001, frames, arrow_types):
    got = {(r.table_name, r.column_name): r for r in PP.profile_datetime(spark, sf001).collect()}
    for t in PP.DATETIME_TABLES:
        df = frames[t]
        for c in df.columns:
            at, vals = arrow_types[t][c], df[c].dropna()
            if at.startswith("date"):
                ts = [pd.Timestamp(v) for v in vals]
            elif at.startswith("timestamp"):
                ts = [pd.Timestamp(v).tz_convert("UTC").tz_localize(None) for v in vals]
            elif at in ("string", "large_string") and len(vals) and all(_is_dt(v) for v in vals):
                ts = [pd.Timestamp(DT.match(v).group(1) + " " + (DT.match(v).group(2) or "00:00:00")) for v in vals]
            else:
                assert (t, c) not in got
                continue
            r = got[(t, c)]
            days = {x.date() for x in ts}
            assert (r.n, r.min_ts, r.max_ts, r.distinct_days) == (len(ts), min(ts), max(ts), len(days)), (t, c)
            assert r.span_days == (max(ts).date() - min(ts).date()).days


def test_cramers_v(spark, sf001, frames, arrow_types):
    kinds = {(r.table_name, r.column_name): r.kind for r in PP.profile_types(spark, sf001).collect()}
    got = {(r.table_name, r.column_a, r.column_b): r for r in PP.profile_cramers_v(spark, sf001).collect()}
    for t, df in frames.items():
        cats = [c for c in df.columns if kinds[(t, c)] in ("categorical", "boolean")]
        for i, a in enumerate(cats):
            for b in cats[i + 1:]:
                sub = df[[a, b]].dropna()
                r = got[(t, a, b)]
                assert r.n == len(sub)
                if not len(sub):
                    continue
                ct = pd.crosstab(sub[a].astype(str), sub[b].astype(str)).to_numpy().astype(float)
                expected = np.outer(ct.sum(1), ct.sum(0)) / ct.sum()
                chi2 = ((ct - expected) ** 2 / expected).sum()
                assert math.isclose(r.chi2, chi2, rel_tol=1e-9, abs_tol=1e-9), (t, a, b)
                k = min(ct.shape)
                if k < 2:
                    assert r.cramers_v is None
                else:
                    assert math.isclose(r.cramers_v, math.sqrt(chi2 / (len(sub) * (k - 1))), rel_tol=1e-9, abs_tol=1e-12)


def test_catalog_agrees_with_its_parts(spark, sf001):
    cat = {r.table_name: r for r in PP.metadata_catalog(spark, sf001).collect()}
    for r in PP.null_counts(spark, sf001).collect():
        assert cat[r.table_name].null_counts[r.column_name] == r.null_count
    for r in PP.numeric_summary(spark, sf001).collect():
        s = cat[r.table_name].numeric_stats[r.column_name]
        assert (s.mean, s.min, s.max) == (r.mean, r.min, r.max)
    for r in PP.table_shape(spark, sf001).collect():
        assert (cat[r.table_name].row_count, cat[r.table_name].columns) == (r.row_count, r.column_names)


def test_staging_counts(spark, sf001, frames, scratch_dir):
    from custodia.plans import staging
    got = {r.table_name: r for r in staging.load_staging(spark, sf001, f"{scratch_dir}/st", f"{scratch_dir}/q").collect()}
    bad_text = {"admissions": ["admission_date", "discharge_date"], "appointments": ["appointment_date"]}
    for t, r in got.items():
        df = frames[t]
        rejected = pd.Series(False, index=df.index)
        for c in bad_text.get(t, []):
            rejected |= df[c].notna() & ~df[c].fillna("").map(_is_dt)
        assert (r.source_rows, r.rejected_rows) == (len(df), int(rejected.sum())), t
        assert r.loaded_rows + r.rejected_rows == r.source_rows
