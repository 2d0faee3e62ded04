"""The trusted zone against a row-by-row judgement, and on its own output."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from custodia.operators.quality import ForeignKey, TableRule
from custodia.operators.trusted import trusted_zone
from custodia.plans.hospital import CLINICAL_TABLES, HOSPITAL_RULES
from custodia.sources.tables import read_parquet_tables

RULES = {"child": TableRule(("id",), (ForeignKey("b", "parent", "id"), ForeignKey("a", "top", "id"))),
         "parent": TableRule(("id",), (ForeignKey("up", "top", "id"),)), "top": TableRule(("id",))}


def judge(tables, rules):
    """Tables are lists of dicts; returns the report rows and the trusted keys."""
    report, trusted, known = [], {}, {}
    waiting = list(tables)
    while waiting:
        name = waiting.pop(0)
        links = {fk.column: fk.parent for fk in rules[name].foreign_keys}
        if any(p not in trusted for p in links.values()):
            waiting.append(name)
            continue
        groups = defaultdict(Counter)
        for row in tables[name]:
            groups[row[rules[name].key[0]]][tuple(row.items())] += 1
        known[name], trusted[name] = set(groups), set()
        for key, rows in groups.items():
            row = dict(next(iter(rows)))
            bad = [c for c in row if c in links and row[c] is not None and row[c] not in trusted[links[c]]]
            if len(rows) > 1:
                report.append((name, key, "conflict", None, sum(rows.values())))
            elif bad:
                orphan = any(row[c] not in known[links[c]] for c in bad)
                report.append((name, key, "orphan" if orphan else "cascade", tuple(bad), sum(rows.values())))
            else:
                trusted[name].add(key)
    return sorted(report, key=repr), trusted


def found(report):
    return sorted(((r.table_name, r.key, r.reason, r.columns and tuple(r.columns), r.row_count) for r in report.collect()), key=repr)


def test_reasons_and_rows_kept(spark, scratch_dir):
    top = [(1, "x"), (1, "x"), (2, "x"), (2, "y"), (3, None)]
    parent = [(10, 1), (11, 2), (12, 9), (13, None), (14, 1), (14, None)]
    child = [(i, a, b) for i, (a, b) in enumerate([(1, 10), (1, 11), (2, 12), (9, 10), (None, None), (3, 14), (3, 99), (2, 99)])] + [(0, 1, 10)] * 2
    data = {"child": (child, "id long, a long, b long"), "parent": (parent, "id long, up long"), "top": (top, "id long, note string")}
    tables = {name: spark.createDataFrame(*rows) for name, rows in data.items()}
    expected, trusted = judge({n: [r.asDict() for r in df.collect()] for n, df in tables.items()}, RULES)
    assert found(trusted_zone(tables, RULES, scratch_dir)) == expected
    for name, df in tables.items():
        kept = spark.read.parquet(f"{scratch_dir}/trusted/{name}")
        assert kept.columns == df.columns and sorted(r.id for r in kept.collect()) == sorted(trusted[name])
        held = spark.read.parquet(f"{scratch_dir}/quarantine/{name}").select("row.*")
        assert sorted(map(repr, held.collect())) == sorted(repr(r) for r in df.collect() if r.id not in trusted[name])
    again = {name: spark.read.parquet(f"{scratch_dir}/trusted/{name}") for name in tables}
    assert trusted_zone(again, RULES, f"{scratch_dir}/again").count() == 0
    empty = {name: df.limit(0) for name, df in tables.items()}
    assert trusted_zone(empty, RULES, f"{scratch_dir}/empty").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hospital(spark, data_root, scratch_dir, folder):
    path = os.path.join(data_root, folder)
    tables = {t: pq.read_table(os.path.join(path, f"{t}.parquet")).to_pylist() for t in CLINICAL_TABLES}
    expected, _ = judge(tables, HOSPITAL_RULES)
    assert found(trusted_zone(read_parquet_tables(spark, path, CLINICAL_TABLES), HOSPITAL_RULES, scratch_dir)) == expected
