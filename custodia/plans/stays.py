"""Questions about the time of stays and visits: who lived where, and which beds were given away twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.asof import latest_before
from custodia.operators.intervals import overlaps
from custodia.plans.patients import patient_history
from custodia.plans.warehouse import ADMISSIONS_VIEW_SQL, APPOINTMENTS_VIEW_SQL, admissions_view_job, appointments_view_job


def facts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every admission and appointment with the patient's version in force at its time, not today's.

    Reports on the past stay as they were when a patient moves. Without a version at that time, the version's columns
    are null.
    """
    kinds = ((admissions_view_job, "admission"), (appointments_view_job, "appointment"))
    admissions, appointments = (
        view(spark, folder).select(F.lit(kind).alias("fact"), F.col(f"{kind}_id").alias("id"), "patient_id", F.col(f"{kind}_date").alias("fact_time"))
        for view, kind in kinds
    )
    versions = patient_history(spark, folder).select("patient_id", "start_date", "end_date", "version", "address")
    found = latest_before(admissions.unionByName(appointments), versions, "patient_id", "fact_time", "start_date", "v")
    valid = F.when(F.col("v.end_date").isNull() | (F.col("v.end_date") > F.col("fact_time")), F.col("v"))
    return found.withColumn("v", valid).select(
        "fact", "id", "patient_id", "fact_time", F.col("v.version").alias("version"), F.col("v.start_date").alias("version_start"), F.col("v.address").alias("address"))


def double_booked_beds(spark: SparkSession, folder: str) -> DataFrame:
    """Times at which two or more stays hold one bed: a contradiction in the admission records."""
    found = overlaps(admissions_view_job(spark, folder), "bed_id", "admission_date", "discharge_date")
    return found.select("bed_id", "from_time", "to_time", F.col("held").alias("stays"), "peak")


# Both answers in SQL over the source tables, found by comparing rows with each other; used as expected results in tests.
FACTS_AS_OF_SQL = f"""WITH facts AS (
  SELECT 'admission' AS fact, admission_id AS id, patient_id, admission_date AS fact_time FROM ({ADMISSIONS_VIEW_SQL})
  UNION ALL SELECT 'appointment', appointment_id, patient_id, appointment_date FROM ({APPOINTMENTS_VIEW_SQL})),
one AS (SELECT DISTINCT ON (patient_id, registered_at) * FROM registrations ORDER BY patient_id, registered_at, registration_id DESC),
fixed AS (SELECT DISTINCT ON (patient_id) patient_id, first_name, last_name, date_of_birth, gender FROM one ORDER BY patient_id, registered_at),
kept AS (SELECT one.* FROM one JOIN fixed f ON one.patient_id = f.patient_id AND one.first_name IS NOT DISTINCT FROM f.first_name
  AND one.last_name IS NOT DISTINCT FROM f.last_name AND one.date_of_birth IS NOT DISTINCT FROM f.date_of_birth AND one.gender IS NOT DISTINCT FROM f.gender),
steps AS (SELECT *, row_number() OVER w = 1 OR address IS DISTINCT FROM lag(address) OVER w AS starts
  FROM kept WINDOW w AS (PARTITION BY patient_id ORDER BY registered_at)),
versions AS (SELECT patient_id, address, registered_at AS start_date, row_number() OVER (PARTITION BY patient_id ORDER BY registered_at) AS version
  FROM steps WHERE starts)
SELECT fact, id, f.patient_id, fact_time, CAST(max(version) AS INTEGER) AS version, CAST(max(start_date) AS TIMESTAMP) AS version_start,
  arg_max_null(address, version) AS address
FROM facts f LEFT JOIN versions v ON f.patient_id = v.patient_id AND v.start_date <= f.fact_time GROUP BY ALL"""
DOUBLE_BOOKED_BEDS_SQL = f"""WITH stays AS (
  SELECT admission_id, bed_id, admission_date AS s, coalesce(discharge_date, TIMESTAMP '9999-01-01') AS e FROM ({ADMISSIONS_VIEW_SQL})
  WHERE discharge_date IS NULL OR discharge_date > admission_date),
moments AS (SELECT DISTINCT bed_id, unnest([s, e]) AS moment FROM stays),
pieces AS (SELECT bed_id, moment AS a, lead(moment) OVER (PARTITION BY bed_id ORDER BY moment) AS b FROM moments),
held AS (SELECT p.bed_id, a, b, count(*) AS n FROM pieces p JOIN stays s ON p.bed_id = s.bed_id AND s.s <= a AND s.e >= b GROUP BY ALL HAVING n > 1),
steps AS (SELECT *, CASE WHEN a IS DISTINCT FROM lag(b) OVER (PARTITION BY bed_id ORDER BY a) THEN 1 ELSE 0 END AS opens FROM held),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY bed_id ORDER BY a) AS run FROM steps),
found AS (SELECT bed_id, min(a) AS f, max(b) AS t, max(n) AS peak FROM runs GROUP BY bed_id, run)
SELECT f.bed_id, f AS from_time, CASE WHEN t < TIMESTAMP '9999-01-01' THEN t END AS to_time,
  (SELECT count(*) FROM stays s WHERE s.bed_id = f.bed_id AND s.s < t AND s.e > f) AS stays, peak
FROM found f"""
