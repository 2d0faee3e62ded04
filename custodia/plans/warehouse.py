"""The hospital star schema: source views, dimensions with history, and facts.

Views turn staging-shaped rows into the grain of each dimension or fact. Dimensions are
written as snapshots and read back before the facts look up their keys. Facts are appended
by business key, so re-running a load adds nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.datetime import date_key, parse_utc_text, utc_date, utc_midnight
from custodia.operators import warehouse as W
from custodia.plans.staging import staging_targets
from custodia.sources.sinks import append_load, latest_snapshot, path_exists, write_snapshot
from custodia.sources.tables import open_parquet, zone

FIRST_LOAD = datetime(2026, 1, 1, tzinfo=timezone.utc)
SECOND_LOAD = datetime(2026, 2, 1, tzinfo=timezone.utc)

PATIENT = W.DimensionSpec(
    key="patient_key", business_key=("patient_id",), type1=("phone",), type2=("address",),
    fixed=("first_name", "last_name", "date_of_birth", "gender"))
HEALTHCARE = W.DimensionSpec(
    key="healthcare_key", business_key=("doctor_id", "equip_id"), type2=("department_name", "specialty"),
    fixed=("department_id", "floor_number", "nurse_name", "equip_name", "equip_type"),
    other=("doctor_name", "nurse_id"))
LOCATION_COLUMNS = ["location_key", "room_id", "room_number", "room_type", "capacity", "floor", "bed_id", "bed_num"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return open_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def new_run(spark: SparkSession) -> str:
    """A new folder of the work area, for a load that begins with an empty warehouse."""
    return zone(spark, f"runs/{uuid.uuid4().hex}")


def warehouse_root(spark: SparkSession, folder: str) -> str:
    """Warehouse folder for the tables of one source folder."""
    import hashlib
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return zone(spark, f"warehouse/{tag}")


# ---------------------------------------------------------------------------------------------
# Views


def healthcare_view(doctors: DataFrame, equipment: DataFrame, departments: DataFrame, nurses: DataFrame) -> DataFrame:
    """One row per doctor and equipment item of the same existing department, with the department
    and its lowest-numbered nurse. The grain is doctor x equipment per department by definition."""
    dep = departments.select("department_id", "department_name", "floor_number").dropDuplicates(["department_id"])
    first_nurse = nurses.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.min(F.struct("nurse_id", "name")).alias("_n"))
    docs = doctors.select(
        "doctor_id", "department_id",
        F.when(F.col("first_name").isNull() & F.col("last_name").isNull(), F.lit(None))
        .otherwise(F.concat_ws(" ", "first_name", "last_name")).alias("doctor_name"),
        F.col("specialization").alias("specialty"))
    eq = equipment.select(F.col("equipment_id").alias("equip_id"), F.col("name").alias("equip_name"),
                          F.col("status").alias("equip_type"), "department_id")
    j = docs.join(dep, "department_id").join(eq, "department_id").join(first_nurse, "department_id", "left")
    return j.select("doctor_id", "doctor_name", "specialty", F.col("_n.nurse_id").alias("nurse_id"),
                    F.col("_n.name").alias("nurse_name"), "department_id", "department_name", "floor_number",
                    "equip_id", "equip_name", "equip_type")


def location_view(rooms: DataFrame, beds: DataFrame) -> DataFrame:
    """One row per bed whose room exists, with the room's details."""
    r = rooms.select("room_id", F.col("room_number").cast("string").alias("room_number"), "type", "capacity", "floor")
    b = beds.select("bed_id", F.col("bed_number").alias("bed_num"), "room_id")
    return b.join(r, "room_id").select("room_id", "room_number", "type", "capacity", "floor", "bed_id", "bed_num")


def admissions_view(admissions: DataFrame) -> DataFrame:
    """Admissions that convert to the staging types, without the diagnosis."""
    good, _ = W.conform(admissions, staging_targets("admissions", admissions), "reject")
    return good.select("admission_id", "patient_id", "room_id", "bed_id", "admission_date", "discharge_date",
                       "total_cost")


def appointments_view(appointments: DataFrame, notifications: DataFrame) -> DataFrame:
    """Appointments at appointment grain with the text of their latest notification."""
    appts = appointments.dropDuplicates(["appointment_id"])
    latest = notifications.groupBy("appointment_id").agg(F.max_by("message", "notification_id").alias("sms_received"))
    j = appts.join(latest, "appointment_id", "left")
    return j.select("appointment_id", "patient_id", "doctor_id",
                    parse_utc_text(F.col("appointment_date")).alias("appointment_date"),
                    "status", "no_show", "sms_received")


def healthcare_view_job(spark, folder):
    return healthcare_view(_t(spark, folder, "doctors"), _t(spark, folder, "equipment"),
                           _t(spark, folder, "departments"), _t(spark, folder, "nurses"))


def location_view_job(spark, folder):
    return location_view(_t(spark, folder, "rooms"), _t(spark, folder, "beds"))


def admissions_view_job(spark, folder):
    return admissions_view(_t(spark, folder, "admissions"))


def appointments_view_job(spark, folder):
    return appointments_view(_t(spark, folder, "appointments"), _t(spark, folder, "notifications"))


# ---------------------------------------------------------------------------------------------
# Dimensions


def build_dim_date(admissions: DataFrame, appointments: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest admission, discharge or appointment date."""
    days = (admissions.select(F.explode(F.array(parse_utc_text(F.col("admission_date")),
                                                parse_utc_text(F.col("discharge_date")))).alias("ts"))
            .unionByName(appointments.select(parse_utc_text(F.col("appointment_date")).alias("ts"))))
    bounds = days.where(F.col("ts").isNotNull()).agg(F.min(utc_date(F.col("ts"))).alias("lo"),
                                                     F.max(utc_date(F.col("ts"))).alias("hi"))
    # One row per day of the range: bounded by the calendar, not by the data.
    cal = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return cal.select(date_key(F.col("d")).alias("date_key"), utc_midnight(F.col("d")).alias("full_date"),
                      F.year("d").alias("year"), F.quarter("d").alias("quarter"), F.month("d").alias("month"),
                      F.dayofmonth("d").alias("day"))


def build_dim_date_job(spark, folder):
    return build_dim_date(_t(spark, folder, "admissions"), _t(spark, folder, "appointments"))


def location_dimension(rows: DataFrame) -> DataFrame:
    """Location members keyed 1.. by (room_id, bed_id)."""
    keyed = W.assign_surrogate_keys(rows, ["room_id", "bed_id"], "location_key")
    return keyed.select("location_key", "room_id", "room_number", F.col("type").alias("room_type"), "capacity",
                        "floor", "bed_id", "bed_num")


def load_location(view: DataFrame, target: str) -> DataFrame:
    """Insert beds the location dimension does not hold yet, keys continuing after its largest."""
    spark = view.sparkSession
    if path_exists(spark, target):
        existing = spark.read.parquet(target)
        new = view.join(existing.select("room_id", "bed_id"), ["room_id", "bed_id"], "left_anti")
        keyed = W.assign_surrogate_keys(new, ["room_id", "bed_id"], "location_key", W.max_key(existing, "location_key"))
        keyed.select("location_key", "room_id", "room_number", F.col("type").alias("room_type"), "capacity", "floor",
                     "bed_id", "bed_num").write.mode("append").parquet(target)
    else:
        location_dimension(view).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Load the location view into an empty location dimension."""
    return load_location(location_view_job(spark, folder), f"{new_run(spark)}/dim_location").select(*LOCATION_COLUMNS)


HEALTHCARE_COLUMNS = ["healthcare_key", "doctor_id", "doctor_name", "specialty", "nurse_id", "nurse_name",
                      "department_id", "department_name", "floor_number", "equip_id", "equip_name", "equip_type",
                      "start_date", "end_date", "is_current", "is_inferred"]


def load_dimension(rows: DataFrame, root: str, spec: W.DimensionSpec, load_ts: datetime,
                   inferred_keys: DataFrame | None = None, order_by=None) -> DataFrame:
    """Apply one batch to the newest snapshot of a dimension and write the result as a new
    snapshot, which is read back and returned. The first batch is an initial load. A batch that
    changes nothing writes nothing."""
    spark = rows.sparkSession
    last = latest_snapshot(spark, root)
    if last is None:
        first = W.one_per_key(rows, spec, order_by) if order_by else rows
        new = W.initial_load(first, spec, load_ts, inferred_keys=inferred_keys)
    else:
        dimension = spark.read.parquet(last)
        new = W.apply_changes(dimension, rows, spec, load_ts, order_by)
        if new is dimension:
            return dimension
    path = write_snapshot(new.select(*spec.columns), root, int(load_ts.timestamp() * 1000))
    return spark.read.parquet(path)


def load_healthcare(view: DataFrame, root: str, load_ts: datetime) -> DataFrame:
    """Apply the healthcare view to the dimension (new snapshot) and return it in column order."""
    return load_dimension(view, root, HEALTHCARE, load_ts).select(*HEALTHCARE_COLUMNS)


def load_dim_healthcare(spark: SparkSession, folder: str) -> DataFrame:
    """Load the healthcare view into an empty healthcare dimension."""
    return load_healthcare(healthcare_view_job(spark, folder), f"{new_run(spark)}/dim_healthcare", FIRST_LOAD)


def patient_keys(patients: DataFrame) -> DataFrame:
    """One current member per distinct patient_id, keyed 1.. by patient_id."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return W.assign_surrogate_keys(ids, ["patient_id"], "patient_key").withColumn("is_current", F.lit(True))


# ---------------------------------------------------------------------------------------------
# Facts

FACT_ADMISSIONS = ["admission_id", "patient_key", "location_key", "admission_date_key", "discharge_date_key",
                   "total_cost", "load_date"]
FACT_APPOINTMENTS = ["appointment_id", "patient_key", "healthcare_key", "appointment_date_key", "status", "no_show",
                     "load_date"]


def fact_admissions(view: DataFrame, patients_dim: DataFrame, location_dim: DataFrame,
                    load_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Admission fact rows and the rows rejected by a failed patient or room lookup."""
    with_patient, no_patient = W.lookup_key(view, patients_dim, {"patient_id": "patient_id"}, "patient_key",
                                            reason="no patient_key for patient_id")
    with_room, no_room = W.lookup_key(with_patient, location_dim, {"room_id": "room_id"}, "location_key",
                                      reason="no location_key for room_id")
    facts = with_room.select(
        "admission_id", "patient_key", "location_key",
        date_key(utc_date(F.col("admission_date"))).alias("admission_date_key"),
        date_key(utc_date(F.col("discharge_date"))).alias("discharge_date_key"),
        "total_cost", F.lit(load_ts).cast("timestamp").alias("load_date"))
    rejected = no_patient.select("admission_id", "reject_reason").unionByName(
        no_room.select("admission_id", "reject_reason"))
    return facts, rejected


def fact_appointments(view: DataFrame, patients_dim: DataFrame, healthcare_dim: DataFrame,
                      load_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Appointment fact rows and the rows rejected by a failed patient or doctor lookup."""
    with_patient, no_patient = W.lookup_key(view, patients_dim, {"patient_id": "patient_id"}, "patient_key",
                                            reason="no patient_key for patient_id")
    with_doc, no_doc = W.lookup_key(with_patient, healthcare_dim, {"doctor_id": "doctor_id"}, "healthcare_key",
                                    reason="no healthcare_key for doctor_id")
    facts = with_doc.select(
        "appointment_id", "patient_key", "healthcare_key",
        date_key(utc_date(F.col("appointment_date"))).alias("appointment_date_key"),
        "status", "no_show", F.lit(load_ts).cast("timestamp").alias("load_date"))
    rejected = no_patient.select("appointment_id", "reject_reason").unionByName(
        no_doc.select("appointment_id", "reject_reason"))
    return facts, rejected


def _load_fact(facts: DataFrame, rejected: DataFrame, target: str, quarantine: str, key: str) -> DataFrame:
    rejected.write.mode("overwrite").parquet(quarantine)
    return append_load(facts, target, [key])


def load_fact_admissions(spark: SparkSession, folder: str, load_ts: datetime = SECOND_LOAD) -> DataFrame:
    """Load dimensions and the admissions fact into an empty warehouse, and quarantine failed lookups."""
    root = new_run(spark)
    location = load_location(location_view_job(spark, folder), f"{root}/dim_location")
    facts, rejected = fact_admissions(admissions_view_job(spark, folder), patient_keys(_t(spark, folder, "patients")),
                                      location, load_ts)
    return _load_fact(facts, rejected, f"{root}/fact_admissions", f"{root}/rejected_admissions",
                      "admission_id").select(*FACT_ADMISSIONS)


def load_fact_appointments(spark: SparkSession, folder: str, load_ts: datetime = SECOND_LOAD) -> DataFrame:
    """Load dimensions and the appointment fact into an empty warehouse, and quarantine failed lookups."""
    root = new_run(spark)
    healthcare = load_healthcare(healthcare_view_job(spark, folder), f"{root}/dim_healthcare", FIRST_LOAD)
    facts, rejected = fact_appointments(appointments_view_job(spark, folder),
                                        patient_keys(_t(spark, folder, "patients")), healthcare, load_ts)
    return _load_fact(facts, rejected, f"{root}/fact_appointments", f"{root}/rejected_appointments",
                      "appointment_id").select(*FACT_APPOINTMENTS)


def lookup_location_key(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions with the location key of their room (smallest key of the room's beds);
    admissions whose room has no location are rejected to the quarantine."""
    location = location_dimension(location_view_job(spark, folder))
    adm = _t(spark, folder, "admissions").select("admission_id", "room_id")
    matched, rejected = W.lookup_key(adm, location, {"room_id": "room_id"}, "location_key")
    rejected.write.mode("overwrite").parquet(f"{warehouse_root(spark, folder)}/rejected_lookup_location")
    return matched.select("admission_id", "room_id", "location_key")


def stamp_patients(spark: SparkSession, folder: str, load_ts: datetime = SECOND_LOAD) -> DataFrame:
    """Distinct patient dimension rows stamped with the load's start time."""
    rows = _t(spark, folder, "patients").select("patient_id", *PATIENT.attributes).distinct()
    return W.stamp_validity(rows, load_ts)


def surrogate_keys_after_1000(spark: SparkSession, folder: str, after: int = 1000) -> DataFrame:
    """Keys after the largest existing key (1000) for the distinct patient ids, in id order."""
    ids = _t(spark, folder, "patients").select("patient_id").distinct()
    return W.assign_surrogate_keys(ids, ["patient_id"], "patient_key", after)


def rerun_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Run the location dimension and both fact loads, then all three again as after a restart;
    report the row counts after each round."""
    root = new_run(spark)
    view_loc = location_view_job(spark, folder)
    patients = patient_keys(_t(spark, folder, "patients"))
    counts = {}
    for round_no in (1, 2):
        location = load_location(view_loc, f"{root}/dim_location")
        healthcare = load_healthcare(healthcare_view_job(spark, folder), f"{root}/dim_healthcare", FIRST_LOAD) \
            if round_no == 1 else spark.read.parquet(latest_snapshot(spark, f"{root}/dim_healthcare"))
        fa, ra = fact_admissions(admissions_view_job(spark, folder), patients, location, SECOND_LOAD)
        fp, rp = fact_appointments(appointments_view_job(spark, folder), patients, healthcare, SECOND_LOAD)
        n_fa = _load_fact(fa, ra, f"{root}/fact_admissions", f"{root}/rejected_admissions", "admission_id").count()
        n_fp = _load_fact(fp, rp, f"{root}/fact_appointments", f"{root}/rejected_appointments", "appointment_id").count()
        counts[round_no] = {"dim_location": location.count(), "fact_admissions": n_fa, "fact_appointments": n_fp}
    rows = [(t, counts[1][t], counts[2][t], counts[2][t] - counts[1][t])
            for t in ("dim_location", "fact_admissions", "fact_appointments")]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, rows_added_second bigint")


# ---------------------------------------------------------------------------------------------
# The whole star schema from staging


def _staged_views(st: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """View inputs from staging tables (staging names mapped back to the view inputs)."""
    doctors = st["doctors"].withColumnRenamed("specialty", "specialization")
    equipment = st["equipment"].withColumnRenamed("equip_id", "equipment_id").withColumnRenamed("type", "status")
    beds = st["beds"].withColumnRenamed("bed_num", "bed_number")
    notifications = st["notifications"].withColumnRenamed("sms_received", "message")
    appts = st["appointments"].dropDuplicates(["appointment_id"])
    latest = notifications.groupBy("appointment_id").agg(F.max_by("message", "notification_id").alias("sms_received"))
    appointments = appts.join(latest, "appointment_id", "left").select(
        "appointment_id", "patient_id", "doctor_id", "appointment_date", "status", "no_show", "sms_received")
    admissions = st["admissions"].select("admission_id", "patient_id", "room_id", "bed_id", "admission_date",
                                         "discharge_date", "total_cost")
    return {
        "healthcare": healthcare_view(doctors, equipment, st["departments"], st["nurses"]),
        "location": location_view(st["rooms"], beds),
        "admissions": admissions,
        "appointments": appointments,
    }


def staged_dim_date(admissions: DataFrame, appointments: DataFrame) -> DataFrame:
    """Calendar over the typed admission, discharge and appointment times."""
    ts = (admissions.select(F.explode(F.array("admission_date", "discharge_date")).alias("ts"))
          .unionByName(appointments.select(F.col("appointment_date").alias("ts"))))
    bounds = ts.where(F.col("ts").isNotNull()).agg(F.min(utc_date(F.col("ts"))).alias("lo"),
                                                   F.max(utc_date(F.col("ts"))).alias("hi"))
    cal = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return cal.select(date_key(F.col("d")).alias("date_key"), utc_midnight(F.col("d")).alias("full_date"),
                      F.year("d").alias("year"), F.quarter("d").alias("quarter"), F.month("d").alias("month"),
                      F.dayofmonth("d").alias("day"))


def load_star_schema(spark: SparkSession, staging_root: str, root: str, load_ts: datetime) -> DataFrame:
    """Date dimension, then patient, healthcare and location dimensions (new snapshots, read
    back), then the admission and appointment facts appended by business key with failed
    lookups quarantined. Returns rows per target."""
    from custodia.plans.hospital import CLINICAL_TABLES
    st = {name: spark.read.parquet(f"{staging_root}/{name}") for name in CLINICAL_TABLES}
    views = _staged_views(st)
    staged_dim_date(views["admissions"], st["appointments"]).write.mode("overwrite").parquet(f"{root}/dim_date")
    patients = load_dimension(st["patients"], f"{root}/dim_patient", PATIENT, load_ts, order_by="greatest")
    healthcare = load_healthcare(views["healthcare"], f"{root}/dim_healthcare", load_ts)
    location = load_location(views["location"], f"{root}/dim_location")
    current_patients = patients.where("is_current")
    fa, ra = fact_admissions(views["admissions"], current_patients, location, load_ts)
    n_fa = _load_fact(fa, ra, f"{root}/fact_admissions", f"{root}/rejected_admissions", "admission_id").count()
    fp, rp = fact_appointments(views["appointments"], current_patients, healthcare, load_ts)
    n_fp = _load_fact(fp, rp, f"{root}/fact_appointments", f"{root}/rejected_appointments", "appointment_id").count()
    rows = [("dim_date", spark.read.parquet(f"{root}/dim_date").count()), ("dim_patient", patients.count()),
            ("dim_healthcare", healthcare.count()), ("dim_location", location.count()),
            ("fact_admissions", n_fa), ("fact_appointments", n_fp)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_warehouse(spark: SparkSession, folder: str, load_ts: datetime | None = None) -> DataFrame:
    """Refresh staging from the protected tables, then load the star schema from it."""
    from custodia.plans.staging import load_staging
    root = warehouse_root(spark, folder)
    load_staging(spark, folder, f"{root}/staging", f"{root}/quarantine")
    return load_star_schema(spark, f"{root}/staging", f"{root}/star", load_ts or datetime.now(timezone.utc))


# ---------------------------------------------------------------------------------------------
# Independent DuckDB statements of the views, keys and facts, used as expected results in tests.

_TS = """CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}}Z?)?')
  THEN coalesce(try_strptime(replace(replace({c}, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S'),
                try_strptime({c}, '%Y-%m-%d')) END"""


def _ts(c: str) -> str:
    return _TS.format(c=c)


HEALTHCARE_VIEW_SQL = """WITH nurse AS (
  SELECT department_id, min(nurse_id) AS nurse_id, arg_min_null(name, nurse_id) AS nurse_name
  FROM nurses WHERE department_id IS NOT NULL GROUP BY department_id),
dep AS (SELECT DISTINCT ON (department_id) department_id, department_name, floor_number FROM departments)
SELECT d.doctor_id,
  CASE WHEN d.first_name IS NULL AND d.last_name IS NULL THEN NULL ELSE concat_ws(' ', d.first_name, d.last_name) END AS doctor_name,
  d.specialization AS specialty, n.nurse_id, n.nurse_name, d.department_id, dep.department_name, dep.floor_number,
  e.equipment_id AS equip_id, e.name AS equip_name, e.status AS equip_type
FROM doctors d JOIN dep ON d.department_id = dep.department_id
JOIN equipment e ON e.department_id = d.department_id
LEFT JOIN nurse n ON n.department_id = d.department_id"""
LOCATION_VIEW_SQL = """SELECT r.room_id, CAST(r.room_number AS VARCHAR) AS room_number, r.type, r.capacity, r.floor,
  b.bed_id, b.bed_number AS bed_num
FROM beds b JOIN rooms r ON b.room_id = r.room_id"""
_ADMISSIONS_TYPED = f"""typed AS (
  SELECT admission_id, patient_id, room_id, bed_id, diagnosis, admission_date AS a_src, discharge_date AS d_src,
    {_ts('admission_date')} AS admission_date, {_ts('discharge_date')} AS discharge_date,
    CAST(total_cost AS DECIMAL(18,2)) AS total_cost
  FROM admissions),
good AS (SELECT * FROM typed WHERE (a_src IS NULL OR admission_date IS NOT NULL)
                               AND (d_src IS NULL OR discharge_date IS NOT NULL))"""
ADMISSIONS_VIEW_SQL = f"""WITH {_ADMISSIONS_TYPED}
SELECT admission_id, patient_id, room_id, bed_id, admission_date, discharge_date, total_cost FROM good"""
CONFORM_SQL = f"""WITH {_ADMISSIONS_TYPED}
SELECT admission_id, admission_date, discharge_date, diagnosis, total_cost, patient_id, room_id, bed_id FROM good"""
APPOINTMENTS_VIEW_SQL = f"""WITH a AS (SELECT DISTINCT * FROM appointments),
latest AS (SELECT appointment_id, arg_max_null(message, notification_id) AS sms_received
           FROM (SELECT DISTINCT * FROM notifications) GROUP BY appointment_id)
SELECT a.appointment_id, a.patient_id, a.doctor_id, {_ts('a.appointment_date')} AS appointment_date, a.status, a.no_show,
  latest.sms_received
FROM a LEFT JOIN latest USING (appointment_id)"""
BUILD_DIM_DATE_SQL = f"""WITH ts AS (
  SELECT {_ts('admission_date')} AS t FROM admissions UNION ALL SELECT {_ts('discharge_date')} FROM admissions
  UNION ALL SELECT {_ts('appointment_date')} FROM appointments),
b AS (SELECT min(CAST(t AS DATE)) AS lo, max(CAST(t AS DATE)) AS hi FROM ts WHERE t IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS d FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS TIMESTAMP) AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day
FROM days"""
_LOCATION_DIM = f"""loc AS (
  SELECT row_number() OVER (ORDER BY room_id, bed_id) AS location_key, room_id, room_number, type AS room_type,
    capacity, floor, bed_id, bed_num FROM ({LOCATION_VIEW_SQL}))"""
LOAD_DIM_LOCATION_SQL = f"""WITH {_LOCATION_DIM}
SELECT location_key, room_id, room_number, room_type, capacity, floor, bed_id, bed_num FROM loc"""
LOOKUP_KEY_SQL = f"""WITH {_LOCATION_DIM}, best AS (SELECT room_id, min(location_key) AS location_key FROM loc GROUP BY room_id)
SELECT a.admission_id, a.room_id, best.location_key FROM admissions a JOIN best ON a.room_id = best.room_id"""
ASSIGN_SURROGATE_KEYS_SQL = """SELECT patient_id, 1000 + row_number() OVER (ORDER BY patient_id) AS patient_key
FROM (SELECT DISTINCT patient_id FROM patients)"""
STAMP_VALIDITY_SQL = """SELECT DISTINCT patient_id, first_name, last_name, date_of_birth, gender, phone, address,
  TIMESTAMP '2026-02-01 00:00:00' AS start_date, CAST(NULL AS TIMESTAMP) AS end_date
FROM patients"""
_PATIENT_DIM = """pat AS (SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS patient_key
  FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL))"""
LOAD_FACT_ADMISSIONS_SQL = f"""WITH {_ADMISSIONS_TYPED}, {_LOCATION_DIM}, {_PATIENT_DIM},
best AS (SELECT room_id, min(location_key) AS location_key FROM loc GROUP BY room_id)
SELECT g.admission_id, pat.patient_key, best.location_key,
  CAST(strftime(g.admission_date, '%Y%m%d') AS INTEGER) AS admission_date_key,
  CAST(strftime(g.discharge_date, '%Y%m%d') AS INTEGER) AS discharge_date_key,
  g.total_cost, TIMESTAMP '2026-02-01 00:00:00' AS load_date
FROM good g JOIN pat ON g.patient_id = pat.patient_id JOIN best ON g.room_id = best.room_id"""
_HEALTHCARE_DIM = f"""hc AS (SELECT row_number() OVER (ORDER BY doctor_id, equip_id) AS healthcare_key, *
  FROM ({HEALTHCARE_VIEW_SQL}))"""
LOAD_DIM_HEALTHCARE_SQL = f"""WITH {_HEALTHCARE_DIM}
SELECT healthcare_key, doctor_id, doctor_name, specialty, nurse_id, nurse_name, department_id, department_name,
  floor_number, equip_id, equip_name, equip_type, TIMESTAMP '2026-01-01 00:00:00' AS start_date,
  CAST(NULL AS TIMESTAMP) AS end_date, true AS is_current, false AS is_inferred
FROM hc"""
LOAD_FACT_APPOINTMENTS_SQL = f"""WITH {_HEALTHCARE_DIM}, {_PATIENT_DIM},
best AS (SELECT doctor_id, min(healthcare_key) AS healthcare_key FROM hc GROUP BY doctor_id),
v AS ({APPOINTMENTS_VIEW_SQL})
SELECT v.appointment_id, pat.patient_key, best.healthcare_key,
  CAST(strftime(v.appointment_date, '%Y%m%d') AS INTEGER) AS appointment_date_key, v.status, v.no_show,
  TIMESTAMP '2026-02-01 00:00:00' AS load_date
FROM v JOIN pat ON v.patient_id = pat.patient_id JOIN best ON v.doctor_id = best.doctor_id"""
