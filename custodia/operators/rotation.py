"""Replacing the encryption key of a secured zone, table by table, so that it can stop and go on anywhere.

A table is first rewritten beside the zone's tables, then a catalogue entry points readers to that copy while the
table itself is replaced, then the entry points back. The catalogue is a small table written as snapshots, each valid
only once complete, so at every moment a reader finds one whole version of every table.
"""

from __future__ import annotations

import os
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custodia.functions import fernet
from custodia.sources.sinks import latest_snapshot, write_snapshot
from custodia.sources.tables import remove_written

# What happened to a value; null stays null.
ROTATED, ALREADY, UNREADABLE = "rotated", "already_rotated", "unreadable"
_NEW, _CATALOGUE = "_new_key", "_catalogue"


def _places(spark: SparkSession, zone: str) -> dict[str, str]:
    """Folders of the tables that aren't under their own name at the moment; a row for each table at most."""
    newest = latest_snapshot(spark, f"{zone}/{_CATALOGUE}")
    return {} if newest is None else {r.table_name: r.place for r in spark.read.parquet(newest).collect()}


def _move(spark: SparkSession, zone: str, places: Mapping[str, str]) -> None:
    rows = spark.createDataFrame(list(places.items()), "table_name string, place string").coalesce(1)
    write_snapshot(rows, f"{zone}/{_CATALOGUE}", int(time.time() * 1000))


def read_secured(spark: SparkSession, zone: str, table: str) -> DataFrame:
    """A table of the secured zone, also while its key is being replaced."""
    return spark.read.parquet(f"{zone}/{_places(spark, zone).get(table, table)}")


def decrypt_any(token: Column, keys: Sequence[str]) -> Column:
    """The text of a token under the first key that opens it; null if none does."""
    return F.coalesce(*(fernet.decrypt(token, key) for key in keys))


def reencrypt(df: DataFrame, columns: Sequence[str], old_key: str, new_key: str) -> tuple[DataFrame, Observation]:
    """`df` with every valid token of `old_key` in `columns` replaced by one of `new_key` for the same text.

    Everything else stays as it is. Once the rows were written, the observation holds for the i-th column the numbers
    of values `rotated{i}`, `already_rotated{i}`, `unreadable{i}` and `null_count{i}`.
    """
    salt, now = os.urandom(32), int(time.time())
    rows = df.select("*", *(fernet.random_iv(salt).alias(f"_iv{i}") for i in range(len(columns))))
    for i, c in enumerate(columns):
        token = F.col(f"`{c}`")
        current = fernet.decrypt(token, new_key).isNotNull()
        rows = rows.withColumns({f"_text{i}": F.when(~current, fernet.decrypt(token, old_key)), f"_current{i}": current})
        state = F.when(token.isNull(), "null_count").when(F.col(f"_current{i}"), ALREADY).when(F.col(f"_text{i}").isNotNull(), ROTATED)
        rows = rows.withColumn(f"_state{i}", state.otherwise(UNREADABLE))
    seen = Observation()
    kinds = (ROTATED, ALREADY, UNREADABLE, "null_count")
    rows = rows.observe(seen, F.count("*").alias("n"), *(
        F.count_if(F.col(f"_state{i}") == kind).alias(f"{kind}{i}") for i in range(len(columns)) for kind in kinds))
    fresh = {c: fernet.encrypt(F.col(f"_text{i}"), F.col(f"_iv{i}"), new_key, now) for i, c in enumerate(columns)}
    return rows.select(*(F.coalesce(fresh[c], F.col(f"`{c}`")).alias(c) if c in fresh else F.col(f"`{c}`") for c in df.columns)), seen


def _settle(spark: SparkSession, zone: str, table: str) -> None:
    """Put a rewritten table back under its own name, with readers on the copy until that is done."""
    places = _places(spark, zone)
    if places.get(table, table) != table:
        spark.read.parquet(f"{zone}/{places.pop(table)}").write.mode("overwrite").parquet(f"{zone}/{table}")
        _move(spark, zone, places)


def rotate_key(spark: SparkSession, zone: str, encrypted: Mapping[str, Sequence[str]], old_key: str, new_key: str) -> DataFrame:
    """Re-encrypt the `encrypted` columns of every named table of the zone; returns what became of the values.

    One row per table and column: values `rotated`, `already_rotated` (valid under the new key before), `unreadable`
    (plain text, altered tokens, other keys) and `null_count`. A run that follows a stopped one completes it. Each table
    is readable all the time with `read_secured`; with both keys, `decrypt_any` opens every value that was readable.
    """
    rows = []
    for table, columns in encrypted.items():
        _settle(spark, zone, table)  # what a stopped run left half done
        rewritten, seen = reencrypt(spark.read.parquet(f"{zone}/{table}"), columns, old_key, new_key)
        copy = f"{_NEW}/{table}"
        rewritten.write.mode("overwrite").parquet(f"{zone}/{copy}")
        found = seen.get
        if any(found[f"{ROTATED}{i}"] for i in range(len(columns))):
            _move(spark, zone, {**_places(spark, zone), table: copy})
            _settle(spark, zone, table)
        remove_written(spark, f"{zone}/{copy}")
        rows += [(table, c, *(found[f"{kind}{i}"] for kind in (ROTATED, ALREADY, UNREADABLE, "null_count"))) for i, c in enumerate(columns)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, rotated bigint, already_rotated bigint, unreadable bigint, null_count bigint")
