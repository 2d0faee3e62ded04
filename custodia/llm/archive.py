"""A content-addressed archive of web records in the manner of WARC files.

Two Parquet tables hold an archive. `records` has a row per record with its exact header text; `payloads` has each
payload once, under its SHA-256. A record that repeats the payload of an earlier one is a `revisit` that names it in
its header. Short payloads stay with their records, as they cost less than a reference. Reading joins both tables
and gives every record back, byte for byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.linking import broadcast_if_small
from custodia.sources.tables import discard, stored, zone

# Records of one payload that a task should meet at most when payloads are joined again.
_SHARE = 20_000


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null. Line breaks in a value would end the header; they are escaped."""
    safe = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def header_value(header: Column, name: str) -> Column:
    """The value of a header line, or null if the header lacks it."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def _counted_parts(rows: DataFrame) -> DataFrame:
    """For every payload and part of its rows: the first record, and what tells different payloads apart."""
    return rows.groupBy("digest", "part").agg(
        F.min(F.struct(F.col("record").isNull(), "record", "place")).alias("first"), F.count("*").alias("n"),
        F.min(F.struct("size", "check")).alias("low"), F.max(F.struct("size", "check")).alias("high"),
    )


def _first_records(parts: DataFrame) -> DataFrame:
    """The first record and the number of records of each payload, repeated for every part of its rows.

    A payload may belong to a third of all rows. By (digest, part) they can be joined with it without meeting in one
    task.
    """
    whole = parts.groupBy("digest").agg(
        F.min("first").alias("first"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    # Equal digests must mean equal bytes: a second hash and the length are compared.
    same = F.when(F.col("low") == F.col("high"), True).otherwise(F.raise_error(F.lit("two payloads share a SHA-256")).cast("boolean"))
    return parts.select("digest", "part").join(whole.where(same).select("digest", "first", "n"), "digest")


def write_archive(
    pages: DataFrame, folder: str, record: str, payload: str, date: str, shortest: int = 100, fields: Mapping[str, str] | None = None
) -> None:
    """Write every row of `pages` as a record to a new archive in `folder`.

    `record` names the column with the records' ids and `payload` that with their content (text is written in UTF-8,
    null as no bytes). `fields` maps further header names to columns; null values give no line. `date` is the time of
    capture, such as '2026-01-01T00:00:00Z'. Of records with equal payloads of at least `shortest` bytes, the one
    with the smallest id is the response. Rows that repeat an id are separate records; a null id gives no id line.
    """
    spark = pages.sparkSession
    fields = fields or {}
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(record).alias("record"), body.alias("payload"), *(F.col(c).alias(f"field{i}") for i, c in enumerate(fields.values()))
    )
    rows = rows.select(
        "*", F.length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"), F.xxhash64("payload").alias("check"),
        F.monotonically_increasing_id().alias("place"),
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once, so that `place` tells rows with equal ids apart from here on.
    rows = stored(rows.withColumn("part", F.pmod(F.xxhash64("place"), F.lit(parts))), "records")
    counted = stored(_counted_parts(rows.where(F.col("size") >= shortest)), "payloads")
    groups = _first_records(counted)
    found = rows.drop("payload").join(groups, ["digest", "part"], "left")
    response = F.col("first").isNull() | (F.col("first.place") == F.col("place"))
    digest = F.concat(F.lit("sha256:"), F.col("digest"))
    name = lambda c: F.concat(F.lit("<urn:record:"), c.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(response, "response").otherwise("revisit")), _line("WARC-Record-ID", name(F.col("record"))),
        _line("WARC-Date", F.lit(date)), *(_line(field, F.col(f"field{i}")) for i, field in enumerate(fields)),
        _line("WARC-Refers-To", F.when(~response, name(F.col("first.record")))), _line("WARC-Payload-Digest", digest),
        _line("Content-Length", F.col("size")), F.lit("\r\n"),
    )
    # Records of a frequent payload are dealt over several shares; the payload goes to each of them when it is read.
    shares = F.ceil(F.col("n") / _SHARE).cast("int")
    found = found.select(
        "record", header.alias("header"), F.when(F.col("n").isNotNull(), F.col("digest")).alias("digest"),
        F.pmod(F.xxhash64("place"), shares).cast("int").alias("share"), "place",
    )
    kept = stored(groups.select(F.col("first.place").alias("place"), shares.alias("shares")).distinct(), "first-records")
    # With this few first records, the payloads are picked where they lie instead of being shuffled.
    rows.join(broadcast_if_small(kept), "place").select("digest", "payload", "shares").write.parquet(f"{folder}/payloads")
    short = rows.where(F.col("size") < shortest).select("place", F.col("payload").alias("short"))
    found.join(short, "place", "left").drop("place").write.parquet(f"{folder}/records")
    discard(rows, counted, kept)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: (record, header, payload), with its whole payload also if it is a revisit.

    Header and payload together are the record's bytes. Reading fails if a payload is missing or does not have its digest.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    long = records.where("digest is not null").join(payloads.drop("shares"), ["digest", "share"], "left")
    short = records.where("digest is null").select("record", "header", F.col("short").alias("payload"))
    found = long.select("record", "header", "payload").unionByName(short)
    sound = F.concat(F.lit("sha256:"), F.sha2("payload", 256)) == header_value(F.col("header"), "WARC-Payload-Digest")
    broken = F.raise_error(F.concat(F.lit("damaged payload of "), F.coalesce(F.col("record").cast("string"), F.lit("a record without id"))))
    return found.withColumn("payload", F.when(F.coalesce(sound, F.lit(False)), F.col("payload")).otherwise(broken.cast("binary")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table `pages` to a new archive in the work area and tell from it what became of every page."""
    pages, out = spark.read.parquet(f"{folder}/pages.parquet"), zone(spark, f"archives/{uuid.uuid4().hex}")
    write_archive(pages, out, "page_id", "html", "2026-01-01T00:00:00Z", fields={"WARC-Target-URI": "url"})
    header, whole = F.col("header"), read_archive(spark, out)
    refers_to = F.regexp_extract(header_value(header, "WARC-Refers-To"), "<urn:record:(.*)>", 1)
    return whole.select(
        F.col("record").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), header_value(header, "WARC-Type").alias("record_type"),
        refers_to.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
