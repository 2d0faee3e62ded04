"""Protection jobs over the hospital tables: mask, encrypt, secure, reveal, audit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import protect as X
from custodia.operators.leaks import readable_values
from custodia.operators.rotation import read_secured, rotate_key
from custodia.operators.runlog import log_event
from custodia.plans.hospital import CLINICAL_TABLES, ENCRYPTED_COLUMNS, MASKED_COLUMNS, REVEAL_ROLES, USER_ROLES
from custodia.sources.tables import open_parquet, read_parquet_tables, zone

KEY_CONF = "custodia.protection.key"
HOSPITAL_POLICY = X.Policy(masked=MASKED_COLUMNS, encrypted=ENCRYPTED_COLUMNS)


def protection_key(spark: SparkSession) -> str:
    """The Fernet key in `custodia.protection.key`, to be set from a secret store.

    It is never written anywhere: whoever can read the secured data must not find the key beside it.
    """
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        raise ValueError(f"set {KEY_CONF} to a Fernet key; custodia.functions.fernet.new_key() makes one")
    return key


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return open_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def mask_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with the policy's masked columns masked."""
    patients = _table(spark, folder, "patients")
    return X.mask_columns(patients, HOSPITAL_POLICY.masked_in(patients))


def encrypt_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with the policy's encrypted columns turned into Fernet tokens under the session key."""
    patients = _table(spark, folder, "patients")
    return X.encrypt_columns(patients, HOSPITAL_POLICY.encrypted_in(patients), protection_key(spark))


def protect_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions under the whole policy: total_cost masked, diagnosis encrypted."""
    return X.apply_policy(_table(spark, folder, "admissions"), HOSPITAL_POLICY, protection_key(spark))


def secure_clinical_tables(spark: SparkSession, folder: str, user: str = "system", log: bool = True) -> DataFrame:
    """Write the secured copy of every clinical table to the `secured` zone and return the manifest.

    Audits the run (`run_security`) and, unless the caller logs it, adds a `security` run event.
    """
    started = datetime.now(timezone.utc)
    tables = read_parquet_tables(spark, folder, CLINICAL_TABLES)
    manifest = X.secure_tables(tables, HOSPITAL_POLICY, protection_key(spark), zone(spark, "secured"))
    X.log_action(spark, zone(spark, "audit"), user, "run_security")
    rows = manifest.collect()
    failed = [r.table_name for r in rows if r.status != "ok"]
    if log:
        log_event(spark, zone(spark, "runlog"), "security", "failed" if failed else "success",
                  f"Secured {len(rows) - len(failed)} tables" + (f"; failed: {', '.join(failed)}" if failed else ""),
                  (datetime.now(timezone.utc) - started).total_seconds())
    return spark.createDataFrame(rows, manifest.schema)


def rotate_zone_key(spark: SparkSession, secured: str, tables: Sequence[str], old_key: str, new_key: str,
                    audit: str | None = None, user: str = "system") -> DataFrame:
    """Replace the key of the named tables of a secured zone and audit it once (`rotate_key`).

    Returns what became of the values of every encrypted column. Give the job `new_key` only afterwards; if it was
    stopped, run it again with the same keys.
    """
    encrypted = {t: HOSPITAL_POLICY.encrypted_in(read_secured(spark, secured, t)) for t in tables}
    report = rotate_key(spark, secured, {t: columns for t, columns in encrypted.items() if columns}, old_key, new_key)
    X.log_action(spark, audit or zone(spark, "audit"), user, "rotate_key")
    return report


def reveal_patients(spark: SparkSession, folder: str, user: str = "doctor") -> DataFrame:
    """Up to ten decrypted secured patients for a doctor; nothing for other roles. Audited."""
    key = protection_key(spark)
    secured = X.apply_policy(_table(spark, folder, "patients"), HOSPITAL_POLICY, key)
    return X.reveal_for_role(secured, HOSPITAL_POLICY, key, user, USER_ROLES, REVEAL_ROLES, 10,
                             zone(spark, "audit"))


def find_unprotected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Readable columns of the clinical tables that hold names, phones, diagnoses or other values hidden elsewhere."""
    return readable_values(read_parquet_tables(spark, folder, CLINICAL_TABLES), HOSPITAL_POLICY)


# Independent DuckDB statement of the masking rule over patients, used as the expected result in tests.
MASK_PATIENTS_SQL = """SELECT patient_id,
  CASE WHEN first_name IS NULL THEN NULL WHEN length(first_name) > 2 THEN substr(first_name, 1, 2) || '****' ELSE '****' END AS first_name,
  CASE WHEN last_name IS NULL THEN NULL WHEN length(last_name) > 2 THEN substr(last_name, 1, 2) || '****' ELSE '****' END AS last_name,
  date_of_birth, gender,
  CASE WHEN phone IS NULL THEN NULL WHEN length(phone) > 2 THEN substr(phone, 1, 2) || '****' ELSE '****' END AS phone,
  address, national_id, insurance_number, department_id
FROM patients"""
