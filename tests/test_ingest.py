"""Metadata of ingested files: what counts as a number, bad files, and the raw copies."""

import os

from custodia.plans.ingest import ingest_folder
from custodia.sources.csv import land_raw, read_csv


def test_numbers_nulls_and_bad_files(spark, scratch_dir):
    # Made-up fields that type inference would take for numbers.
    text = 'id,code,amount,mixed name,empty,flag\n007,12D,1.5,"a, ""b""\nc",,1\n8,NaN,-2.25,,,7f\n+9,7,,é,"",3\n'
    upload = f"{scratch_dir}/upload"
    os.mkdir(upload)
    for name, content in (("t", text), ("empty", "x\n")):
        with open(f"{upload}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(content)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in ingest_folder(spark, upload, f"{scratch_dir}/raw").collect()}
    assert found == {
        ("t", "id"): (3, 0, 8.0, 7.0, 9.0, None), ("t", "code"): (3, 0, None, None, None, None), ("t", "amount"): (3, 1, -0.375, -2.25, 1.5, None),
        ("t", "mixed name"): (3, 1, None, None, None, None), ("t", "empty"): (3, 3, None, None, None, None), ("t", "flag"): (3, 0, None, None, None, None),
        ("empty", "x"): (0, 0, None, None, None, None)}
    raw = spark.read.parquet(f"{scratch_dir}/raw/t")
    assert sorted(r.id for r in raw.collect()) == ["+9", "007", "8"] and raw.select("source_file").distinct().count() == 1


def test_one_large_file_is_read_by_many_tasks(spark, scratch_dir):
    # Made-up fields with quotes, commas and line breaks; one of them is longer than several blocks.
    notes = ['say "hi", then\nleave', "plain", "", "\n\n", 'a\r\nb ""', " padded ", "é" * 50 + "\n" * 3000, "id,note"]
    rows = [(str(i), notes[i % len(notes)] if i % 97 == 6 or i % len(notes) != 6 else "short") for i in range(4000)]
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    path = f"{scratch_dir}/t.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("id,note\n" + "".join(f"{i},{quoted(v)}\n" for i, v in rows))
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        whole = land_raw(spark, path, "whole", scratch_dir)
        split = land_raw(spark, path, "split", scratch_dir, split_bytes=1000)
        found = sorted(map(tuple, split.collect()), key=lambda r: int(r[0]))
        assert found == sorted(map(tuple, whole.collect()), key=lambda r: int(r[0]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [r[:2] for r in found] == [(i, v or None) for i, v in rows]
    assert len(os.listdir(f"{scratch_dir}/split")) > len(os.listdir(f"{scratch_dir}/whole"))
    assert read_csv(spark, f"{scratch_dir}/t*.csv", schema="id string, note string").count() == len(rows)
