"""The hourly refresh of the hospital warehouse, and the figures that its dashboard shows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.datetime import date_key, utc_date
from custodia.operators.facts import Lookup, load_facts
from custodia.plans import warehouse as W
from custodia.sources.sinks import latest_snapshot
from custodia.sources.tables import read_parquet_tables

SOURCE_TABLES = ("patients", "admissions", "appointments", "notifications", "rooms", "beds", "doctors", "equipment",
                 "departments", "nurses")


def _day(column: str):
    return date_key(utc_date(F.col(column)))


def refresh_warehouse(tables: Mapping[str, DataFrame], root: str, load_ts: datetime) -> None:
    """Bring the warehouse in `root` up to date with the source tables; the first refresh creates it.

    Dimension members keep their keys, and new ones are added. New admissions and appointments become facts; those
    whose patient, room or doctor is unknown wait and are tried again by every later refresh.
    """
    patients = W.load_dimension(tables["patients"].where("patient_id is not null"), f"{root}/dim_patient", W.PATIENT, load_ts,
                                order_by="greatest")
    healthcare = W.load_healthcare(W.healthcare_view(*(tables[t] for t in ("doctors", "equipment", "departments", "nurses"))),
                                   f"{root}/dim_healthcare", load_ts)
    location = W.load_location(W.location_view(tables["rooms"], tables["beds"]), f"{root}/dim_location")
    patient = Lookup(patients.where("is_current"), {"patient_id": "patient_id"}, "patient_key")
    load_facts(
        W.admissions_view(tables["admissions"]), f"{root}/admissions", "admission_id",
        [patient, Lookup(location, {"room_id": "room_id"}, "location_key")],
        {"admission_id": F.col("admission_id"), "patient_key": F.col("patient_key"), "location_key": F.col("location_key"),
         "admission_date_key": _day("admission_date"), "discharge_date_key": _day("discharge_date"), "total_cost": F.col("total_cost")},
        load_ts)
    load_facts(
        W.appointments_view(tables["appointments"], tables["notifications"]).drop("sms_received"), f"{root}/appointments", "appointment_id",
        [patient, Lookup(healthcare.where("is_current"), {"doctor_id": "doctor_id"}, "healthcare_key")],
        {"appointment_id": F.col("appointment_id"), "patient_key": F.col("patient_key"), "healthcare_key": F.col("healthcare_key"),
         "appointment_date_key": _day("appointment_date"), "status": F.col("status"), "no_show": F.col("no_show")},
        load_ts)


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of a refreshed warehouse: both facts and the newest snapshot of every dimension."""
    return {
        "admissions": spark.read.parquet(f"{root}/admissions/facts"), "appointments": spark.read.parquet(f"{root}/appointments/facts"),
        "patient": spark.read.parquet(latest_snapshot(spark, f"{root}/dim_patient")),
        "healthcare": spark.read.parquet(latest_snapshot(spark, f"{root}/dim_healthcare")),
        "location": spark.read.parquet(f"{root}/dim_location"),
    }


def facts_by_load(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Every stored fact with the id of its patient and the time of the load that added it."""
    facts = [warehouse[t].select(F.lit(kind).alias("fact"), F.col(key).alias("id"), "patient_key", "load_date")
             for t, kind, key in (("admissions", "admission", "admission_id"), ("appointments", "appointment", "appointment_id"))]
    named = facts[0].unionByName(facts[1]).join(warehouse["patient"].select("patient_key", "patient_id"), "patient_key")
    return named.select("fact", "id", "patient_id", "load_date")


def dashboard_figures(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly figures of the hospital: admissions by room type and appointments by specialty.

    Both facts are brought to one shape and summed in one grouping. Categories are compared in lower case without outer
    blanks. `total_cost` and `mean_stay_days` are null for appointments, `no_show_rate` for admissions, and each where
    no fact has a value.
    """
    day = lambda key: F.to_date(F.col(key).cast("string"), "yyyyMMdd")
    stay = F.date_diff(day("discharge_date_key"), day("admission_date_key"))
    admissions = warehouse["admissions"].join(warehouse["location"].select("location_key", "room_type"), "location_key").select(
        F.lit("admissions").alias("subject"), F.col("room_type").alias("category"), day("admission_date_key").alias("day"),
        "patient_key", F.col("total_cost").cast("decimal(18,2)").alias("cost"), F.when(stay >= 0, stay).alias("stay"),
        F.lit(None).cast("double").alias("missed"))
    appointments = warehouse["appointments"].join(warehouse["healthcare"].select("healthcare_key", "specialty"), "healthcare_key").select(
        F.lit("appointments").alias("subject"), F.col("specialty").alias("category"), day("appointment_date_key").alias("day"),
        "patient_key", F.lit(None).cast("decimal(18,2)").alias("cost"), F.lit(None).cast("int").alias("stay"),
        F.col("no_show").cast("int").cast("double").alias("missed"))
    # One patient may have several versions, and so several keys.
    facts = admissions.unionByName(appointments).join(warehouse["patient"].select("patient_key", "patient_id"), "patient_key")
    category = F.lower(F.trim("category"))
    groups = facts.groupBy(F.trunc("day", "month").alias("month"), "subject", category.alias("category"))
    return groups.agg(
        F.count("*").alias("facts"), F.count_distinct("patient_id").alias("patients"), F.sum("cost").cast("decimal(28,2)").alias("total_cost"),
        F.avg("stay").alias("mean_stay_days"), F.avg("missed").alias("no_show_rate"))


def hospital_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables in `folder` into a new warehouse and return the figures of its dashboard."""
    root = W.new_run(spark)
    refresh_warehouse(read_parquet_tables(spark, folder, SOURCE_TABLES), root, W.SECOND_LOAD)
    return dashboard_figures(read_warehouse(spark, root))


# The dashboard's figures in SQL over the source tables, used as the expected result in tests.
HOSPITAL_DASHBOARD_SQL = f"""WITH facts AS (
  SELECT 'admissions' AS subject, room_type AS category, strptime(CAST(admission_date_key AS VARCHAR), '%Y%m%d') AS day,
    patient_key, total_cost, date_diff('day', strptime(CAST(admission_date_key AS VARCHAR), '%Y%m%d'),
                                       strptime(CAST(discharge_date_key AS VARCHAR), '%Y%m%d')) AS stay, NULL AS no_show
  FROM ({W.LOAD_FACT_ADMISSIONS_SQL}) JOIN ({W.LOAD_DIM_LOCATION_SQL}) USING (location_key)
  UNION ALL
  SELECT 'appointments', specialty, strptime(CAST(appointment_date_key AS VARCHAR), '%Y%m%d'), patient_key, NULL, NULL, no_show
  FROM ({W.LOAD_FACT_APPOINTMENTS_SQL}) JOIN ({W.LOAD_DIM_HEALTHCARE_SQL}) USING (healthcare_key))
SELECT CAST(date_trunc('month', day) AS DATE) AS month, subject, lower(trim(category)) AS category, count(*) AS facts,
  count(DISTINCT patient_key) AS patients, CAST(sum(total_cost) AS DECIMAL(28,2)) AS total_cost,
  avg(CASE WHEN stay >= 0 THEN stay END) AS mean_stay_days, avg(CAST(no_show AS INTEGER)) AS no_show_rate
FROM facts GROUP BY ALL"""
