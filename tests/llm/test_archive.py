"""Archives read back give every record as it was; repeated payloads are stored once."""

import hashlib

import pytest
from pyspark.errors import PySparkException

from custodia.llm import archive


def read(spark, folder):
    value = lambda r, name: next((l.split(": ", 1)[1] for l in r.header.split("\r\n") if l.startswith(name + ": ")), None)
    return [
        (r.record, bytes(r.payload), value(r, "WARC-Type"), value(r, "WARC-Refers-To"), value(r, "WARC-Target-URI"), value(r, "WARC-Payload-Digest"))
        for r in archive.read_archive(spark, folder).collect()
    ]


def test_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archive, "_SHARE", 7)
    # Made-up pages: one long text for a third of all rows, short ones, none, and a record id that comes twice.
    text = lambda i: "größe " * 30 if i % 3 == 0 else None if i % 7 == 1 else "" if i % 7 == 2 else f"page {i % 40} " * (i % 25)
    rows = [(i, text(i), None if i % 11 == 0 else f"http://x/{i}\r\nWARC-Type: a", 0) for i in range(5, 200)]
    rows += [(9, "größe " * 30, "http://again", 1), (None, "größe " * 30, "http://none", 1), (None, "alone " * 50, None, 1)]
    frame = spark.createDataFrame(rows, "id long, html string, url string, size int").repartition(6)
    folder = f"{scratch_dir}/archive"
    archive.write_archive(frame, folder, "id", "html", "2026-01-01T00:00:00Z", fields={"WARC-Target-URI": "url"})

    first = {}
    for i, body, _, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(body, i)
    expected, seen = [], set()
    for i, body, url, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (body or "").encode()
        again = len(data) >= 100 and body in seen
        seen.add(body)
        address = url and url.replace("\r", "%0D").replace("\n", "%0A")
        digest = "sha256:" + hashlib.sha256(data).hexdigest()
        expected.append((i, data, "revisit" if again else "response", f"<urn:record:{first[body]}>" if again else None, address, digest))
    without = lambda found: sorted(map(repr, found))
    got = read(spark, folder)
    # Of the two records 9 either may count as the first.
    assert without((*r[:4], r[5]) for r in got) == without((*r[:4], r[5]) for r in expected)
    assert without((r[0], r[4]) for r in got) == without((r[0], r[4]) for r in expected)
    payloads = spark.read.parquet(f"{folder}/payloads")
    assert payloads.count() == len({r[1] for r in expected if len(r[1]) >= 100})
    assert payloads.agg({"shares": "max"}).first()[0] > 5


def test_headers_are_exact(spark, scratch_dir):
    frame = spark.createDataFrame([(1, "ab")], "id long, html string")
    archive.write_archive(frame, f"{scratch_dir}/a", "id", "html", "2026-01-01T00:00:00Z")
    assert archive.read_archive(spark, f"{scratch_dir}/a").first().header == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'ab').hexdigest()}\r\nContent-Length: 2\r\n\r\n"
    )


def test_damage_is_noticed(spark, scratch_dir):
    frame = spark.createDataFrame([(1, "x" * 200), (2, "x" * 200)], "id long, html string")
    archive.write_archive(frame, f"{scratch_dir}/a", "id", "html", "2026-01-01T00:00:00Z")
    payloads = spark.read.parquet(f"{scratch_dir}/a/payloads").selectExpr("digest", "cast('y' as binary) as payload", "shares").collect()
    spark.createDataFrame(payloads, "digest string, payload binary, shares int").write.mode("overwrite").parquet(f"{scratch_dir}/a/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.read_archive(spark, f"{scratch_dir}/a").collect()


def test_empty_table(spark, scratch_dir):
    archive.write_archive(spark.createDataFrame([], "id long, html string"), f"{scratch_dir}/a", "id", "html", "2026-01-01T00:00:00Z")
    assert archive.read_archive(spark, f"{scratch_dir}/a").count() == 0
