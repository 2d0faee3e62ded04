"""Column protection: masking, Fernet encryption and decryption, role-gated reveal, audit trail.

A policy maps exact, case-sensitive column names to `mask` or `encrypt`; names a table does
not have are ignored. Applying it is one projection per table: no shuffle and no Python
worker. Encryption needs one extra projection for the per-row IVs (see
`custodia.functions.fernet.random_iv`).
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.functions import fernet
from custodia.functions.text import as_text, is_missing, mask_value

AUDIT_SCHEMA = "timestamp timestamp, user string, action string"


@dataclass(frozen=True)
class Policy:
    """Columns to mask and to encrypt, by exact name, for every table."""

    masked: tuple[str, ...] = ()
    encrypted: tuple[str, ...] = ()
    overrides: Mapping[str, "Policy"] = field(default_factory=dict)

    def for_table(self, table: str | None) -> "Policy":
        return self.overrides.get(table, self) if table else self

    def masked_in(self, df: DataFrame) -> list[str]:
        return [c for c in df.columns if c in self.masked]

    def encrypted_in(self, df: DataFrame) -> list[str]:
        return [c for c in df.columns if c in self.encrypted and c not in self.masked]


def _c(name: str):
    return F.col(f"`{name}`")


def mask_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the first two characters of each named column, followed by `****`."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[mask_value(_c(c), types[c]).alias(c) if c in columns else _c(c) for c in df.columns])


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: str, issued_at: int | None = None) -> DataFrame:
    """Replace each named column by Fernet tokens of its text; null (and NaN) stays null."""
    return apply_policy(df, Policy(encrypted=tuple(columns)), key, issued_at)


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Decrypt the named columns to text; values that are not valid tokens under `key` pass through."""
    return df.select(*[
        F.coalesce(fernet.decrypt(_c(c).cast("string"), key), _c(c).cast("string")).alias(c) if c in columns else _c(c)
        for c in df.columns
    ])


def apply_policy(df: DataFrame, policy: Policy, key: str | None, issued_at: int | None = None) -> DataFrame:
    """Mask and encrypt the policy's columns present in `df`; keep the rest and the column order."""
    masked, encrypted = policy.masked_in(df), policy.encrypted_in(df)
    if encrypted and key is None:
        raise ValueError("the policy encrypts columns but no key was given")
    types = {f.name: f.dataType for f in df.schema.fields}
    src = df
    if encrypted:
        salt = os.urandom(32)
        # IVs in their own projection: the non-deterministic value is computed once per row.
        src = df.select("*", *[fernet.random_iv(salt).alias(f"__iv{i}") for i in range(len(encrypted))])
    issued_at = int(time.time()) if issued_at is None else issued_at
    out = []
    for c in df.columns:
        if c in masked:
            out.append(mask_value(_c(c), types[c]).alias(c))
        elif c in encrypted:
            text = F.when(~is_missing(_c(c), types[c]), as_text(_c(c), types[c]))
            out.append(fernet.encrypt(text, F.col(f"__iv{encrypted.index(c)}"), key, issued_at).alias(c))
        else:
            out.append(_c(c))
    return src.select(*out)


def unprotected_text_columns(df: DataFrame, policy: Policy) -> list[str]:
    """String columns the policy leaves readable, in table order."""
    protected = set(policy.masked_in(df)) | set(policy.encrypted_in(df))
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in protected]


def secure_tables(
    tables: Mapping[str, DataFrame],
    policy: Policy,
    key: str,
    target: str,
    issued_at: int | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """Write `apply_policy` of every table to `target/NAME` (replacing it) and return a manifest.

    The manifest has, per table, the secured row and column counts (rows counted while
    writing), the masked, encrypted and still readable text columns, and 'ok' or the error;
    a failing table does not stop the others.
    """
    spark = next(iter(tables.values())).sparkSession

    def one(item):
        name, df = item
        p = policy.for_table(name)
        try:
            secured = apply_policy(df, p, key, issued_at)
            seen = Observation(f"secure_{name}")
            secured.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{target}/{name}")
            return (name, int(seen.get["rows"]), len(secured.columns), p.masked_in(df), p.encrypted_in(df),
                    unprotected_text_columns(df, p), "ok")
        except Exception as exc:
            return (name, None, None, p.masked_in(df), p.encrypted_in(df), unprotected_text_columns(df, p),
                    f"error: {exc}")

    # Tables are independent: their writes run as concurrent Spark jobs from a few threads.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        rows = list(pool.map(one, tables.items()))
    return spark.createDataFrame(
        rows,
        "table_name string, row_count bigint, column_count int, masked_columns array<string>, "
        "encrypted_columns array<string>, unprotected_columns array<string>, status string",
    )


# ---------------------------------------------------------------------------------------------
# Audit trail


def log_action(spark: SparkSession, path: str, user: str, action: str, at: datetime | None = None) -> None:
    """Append one audit record (UTC time, user, action)."""
    at = at or datetime.now(timezone.utc)
    spark.createDataFrame([(at, user, action)], AUDIT_SCHEMA).write.mode("append").parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """All audit records, oldest first."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(path).orderBy("timestamp")


def import_text_log(spark: SparkSession, text_path: str, path: str) -> DataFrame:
    """Append the records of a text audit log (`time | user | action` per line, time in UTC)."""
    lines = spark.read.text(text_path).where(F.trim("value") != "")
    parts = F.split(F.col("value"), r" \| ", 3)
    text = F.concat(F.trim(parts[0]), F.lit("Z"))
    stamp = F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX")),
                       F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssX")))
    records = lines.select(stamp.alias("timestamp"), parts[1].alias("user"), parts[2].alias("action"))
    records.write.mode("append").parquet(path)
    return records


# ---------------------------------------------------------------------------------------------
# Role-gated reveal


def reveal_for_role(
    secured: DataFrame,
    policy: Policy,
    key: str,
    user: str,
    roles: Mapping[str, str],
    allowed_roles: Sequence[str] = ("doctor",),
    limit: int | None = 10,
    audit_path: str | None = None,
) -> DataFrame:
    """Decrypt the policy's encrypted columns for users whose role is allowed; others get no rows.

    Every call, granted or denied, is audited when `audit_path` is given. The row limit is
    applied before decryption, so only the rows shown are decrypted.
    """
    spark = secured.sparkSession
    granted = roles.get(user) in allowed_roles
    if audit_path:
        log_action(spark, audit_path, user, "decrypt_data" if granted else "decrypt_denied")
    if not granted:
        return secured.limit(0)
    rows = secured.limit(limit) if limit is not None else secured
    return decrypt_columns(rows, policy.encrypted_in(secured), key)
