"""Protected values in readable columns, against a search of every text for every value."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from custodia.operators.leaks import _text_runs, _value_keys, readable_values
from custodia.operators.protect import Policy
from custodia.plans.hospital import CLINICAL_TABLES
from custodia.plans.protection import HOSPITAL_POLICY
from custodia.sources.tables import read_parquet_tables


def holds(text, value):
    at = text.find(value)
    while at >= 0:
        around = text[at - 1:at] + text[at + len(value):at + len(value) + 1]
        if not any(c.isalpha() or c.isdecimal() for c in around):
            return True
        at = text.find(value, at + 1)
    return False


def search(tables, policy):
    """Tables are lists of dicts that hold their text columns only."""
    hidden = set(policy.masked) | set(policy.encrypted)
    values, texts = defaultdict(set), defaultdict(lambda: defaultdict(int))
    for name, rows in tables.items():
        for row in rows:
            for c, v in row.items():
                if v is not None and c in hidden:
                    values[c].add(v.strip(" ").lower())
                elif v is not None:
                    texts[name, c][v.lower()] += 1
    out = []
    for (name, c), found in texts.items():
        for column, pool in values.items():
            hits = {t: [v for v in pool if len(v) >= 4 and v in t and holds(t, v)] for t in found}
            if any(hits.values()):
                out.append((name, c, column, sum(found[t] for t, h in hits.items() if h), len({v for h in hits.values() for v in h})))
    return sorted(out)


def test_small_rows(spark):
    # Made-up names and numbers.
    people = [(" Anna-Lena Roth ", "+1 (555) 0101"), ("Bo", "----"), ("Émile", None), ("x.*y\\E z", "one two three four five six seven"), ("ROTH", "555 0101"), (None, "")]
    notes = ["anna-lena roth called", "Anna-Lena  Roth", "Anna-Lena Rothe", "xémile", "(ÉMILE)", "call +1 (555) 0101!", "call +1 (555) 01012", "a ------ b", "a----b",
             "X.*Y\\e Z", "say one two three four five six seven", "one two three four five six eight", "Roth", "Roth", "", None, "Bo", "東roth", "roth東 roth"]
    policy = Policy(masked=("name",), encrypted=("phone",))
    tables = {"p": spark.createDataFrame(people, "name string, phone string"), "n": spark.createDataFrame([(n, 1) for n in notes], "note string, k int")}
    expected = search({"p": [dict(zip(("name", "phone"), r)) for r in people], "n": [{"note": n} for n in notes]}, policy)
    assert len(expected) == 2 and sorted(map(tuple, readable_values(tables, policy).collect())) == expected
    assert readable_values({k: df.limit(0) for k, df in tables.items()}, policy).count() == 0
    assert readable_values({"n": tables["n"]}, policy).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hospital(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    tables = {}
    for t in CLINICAL_TABLES:
        table = pq.read_table(os.path.join(path, f"{t}.parquet"))
        tables[t] = table.select([f.name for f in table.schema if str(f.type) in ("string", "large_string")]).to_pylist()
    got = readable_values(read_parquet_tables(spark, path, CLINICAL_TABLES), HOSPITAL_POLICY)
    assert sorted(map(tuple, got.collect())) == search(tables, HOSPITAL_POLICY)


def test_only_runs_that_begin_like_a_value_are_joined(spark):
    # Made-up words; the second value begins like no text.
    keys = _value_keys(spark.createDataFrame([("w7 w8 x",), ("nobody here",), ("----",)], "value string"))
    text = " ".join(f"w{i}" for i in range(200))
    runs = _text_runs(spark.createDataFrame([(1, text), (2, "a ----- b")], "text_id long, text string"), keys).collect()
    assert sorted(r.text_id for r in runs) == [1, 2, 2]
