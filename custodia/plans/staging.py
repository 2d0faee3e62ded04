"""Staging: conform the secured clinical tables to the typed staging schema.

Each staging table is emptied and reloaded; rows whose values do not convert are written to
a quarantine with the table and the reason.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from custodia.operators import protect as X
from custodia.operators.warehouse import Target, conform_rows, split_rows
from custodia.plans.hospital import CLINICAL_TABLES, ENCRYPTED_COLUMNS, MASKED_COLUMNS
from custodia.plans.protection import HOSPITAL_POLICY, protection_key
from custodia.sources.tables import discard, open_parquet, read_parquet_tables, stored, zone

MONEY = "decimal(18,2)"

# Renames and conversions from the raw tables to the staging schema; other columns keep
# their name and type. departments drops head_doctor_id.
STAGING_CHANGES = {
    "admissions": {"admission_date": Target("admission_date", "admission_date", "timestamp"),
                   "discharge_date": Target("discharge_date", "discharge_date", "timestamp"),
                   "total_cost": Target("total_cost", "total_cost", "cast", MONEY)},
    "appointments": {"appointment_date": Target("appointment_date", "appointment_date", "timestamp")},
    "beds": {"bed_number": Target("bed_number", "bed_num")},
    "departments": {"budget": Target("budget", "budget", "cast", MONEY), "head_doctor_id": None},
    "doctors": {"specialization": Target("specialization", "specialty"),
                "salary": Target("salary", "salary", "cast", MONEY)},
    "equipment": {"equipment_id": Target("equipment_id", "equip_id"), "status": Target("status", "type")},
    "medical_history": {},
    "notifications": {"message": Target("message", "sms_received")},
    "nurses": {},
    "patients": {},
    "rooms": {"maintenance_date": Target("maintenance_date", "maint_date"),
              "room_number": Target("room_number", "room_number", "text")},
}
# Policy used to feed staging: the masked numeric columns cannot load into their decimal
# staging columns, so they stay readable here.
STAGING_POLICY = X.Policy(masked=tuple(c for c in MASKED_COLUMNS if c not in ("salary", "total_cost")),
                          encrypted=ENCRYPTED_COLUMNS)


def staging_targets(table: str, df: DataFrame) -> list[Target]:
    changes = STAGING_CHANGES.get(table, {})
    out = []
    for c in df.columns:
        if c in changes:
            if changes[c] is not None:
                out.append(changes[c])
        else:
            out.append(Target(c, c))
    return out


def staging_type(table: str, column: str, source_type: str) -> str:
    """Type name of a column in its staging table."""
    t = STAGING_CHANGES.get(table, {}).get(column)
    if t is None:
        return source_type
    if t.kind == "cast":
        return t.type
    if t.kind == "timestamp":
        return "timestamp"
    if t.kind == "text":
        return "string"
    return source_type


def validate_policy_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Policy columns of the clinical tables whose protected text cannot load into their typed
    staging column (checked before anything is written)."""
    tables = read_parquet_tables(spark, folder, CLINICAL_TABLES)
    rows = []
    for name, df in tables.items():
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for c in df.columns:
            action = "mask" if c in HOSPITAL_POLICY.masked else "encrypt" if c in HOSPITAL_POLICY.encrypted else None
            if action:
                st = staging_type(name, c, types[c])
                rows.append((name, c, action, st, st != "string"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, action string, staging_type string, conflict boolean")


def policy_conflicts(spark: SparkSession, folder: str, policy: X.Policy = STAGING_POLICY) -> list[tuple[str, str]]:
    """(table, column) pairs where `policy` would mask or encrypt a column whose staging type is
    not text, so the protected value could not load; read from the schemas only."""
    out = []
    for name, df in read_parquet_tables(spark, folder, CLINICAL_TABLES).items():
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for c in policy.masked_in(df) + policy.encrypted_in(df):
            if staging_type(name, c, types[c]) != "string":
                out.append((name, c))
    return out


def conform_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw admissions converted to the staging schema, rejecting rows that do not convert.

    The rejected rows are written to the quarantine with their failing columns.
    """
    admissions = open_parquet(spark, f"{folder.rstrip('/')}/admissions.parquet")
    good, rejected = split_rows(stored(conform_rows(admissions, staging_targets("admissions", admissions)), "conformed"))
    rejected.withColumn("table_name", F.lit("admissions")).write.mode("overwrite").parquet(
        zone(spark, "quarantine/conform_admissions"))
    return good


def load_staging(spark: SparkSession, folder: str, staging_root: str | None = None,
                 quarantine_root: str | None = None) -> DataFrame:
    """Refresh the eleven staging tables from protected copies of the clinical tables.

    Each value is encrypted and converted once; good and rejected rows are parted afterwards.
    Returns per table the source, loaded and rejected row counts (counted while writing).
    """
    staging_root = staging_root or zone(spark, "staging")
    quarantine_root = quarantine_root or zone(spark, "quarantine")
    key = protection_key(spark)

    def one(item):
        name, df = item
        secured = X.apply_policy(df, STAGING_POLICY, key)
        rows = stored(conform_rows(secured, staging_targets(name, secured)), f"conformed-{name}")
        good, rejected = split_rows(rows)
        loaded, bad = Observation(f"loaded_{name}"), Observation(f"rejected_{name}")
        good.observe(loaded, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{staging_root}/{name}")
        (rejected.withColumn("table_name", F.lit(name)).observe(bad, F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(f"{quarantine_root}/{name}"))
        discard(rows)
        n_loaded, n_bad = int(loaded.get["n"]), int(bad.get["n"])
        return (name, n_loaded + n_bad, n_loaded, n_bad)

    # Tables are independent: their loads run as concurrent Spark jobs from a few threads.
    tables = read_parquet_tables(spark, folder, CLINICAL_TABLES)
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(one, tables.items()))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, loaded_rows bigint, rejected_rows bigint")
