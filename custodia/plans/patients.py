"""Who the patients are: their history from timed registrations, and people registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.operators.linkage import Attribute, link_records
from custodia.sources.tables import open_parquet, stored, zone

FIXED = ("first_name", "last_name", "date_of_birth", "gender")


def patient_versions(registrations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions of each patient by address, and the registrations rejected for changing a fixed attribute.

    Exact repeats count once, and of several registrations at one moment the one with the greatest id. The
    order in which rows arrive does not matter. Rejected rows name the first attribute that differs.
    """
    same_moment = Window.partitionBy("patient_id", "registered_at").orderBy(F.desc("registration_id"))
    in_time = Window.partitionBy("patient_id").orderBy("registered_at")
    rows = registrations.distinct().withColumn("_place", F.row_number().over(same_moment)).where("_place = 1")
    differs = F.coalesce(*(
        F.when(~F.col(c).eqNullSafe(F.first(c).over(in_time.rowsBetween(Window.unboundedPreceding, 0))), c) for c in FIXED
    ))
    rows = stored(rows.drop("_place").withColumn("reject_reason", differs), "registrations")
    before = F.lag(F.struct("address")).over(in_time)
    starts = before.isNull() | ~F.col("address").eqNullSafe(before["address"])
    kept = rows.where("reject_reason is null").withColumn("_starts", starts.cast("int"))
    kept = kept.withColumn("version", F.sum("_starts").over(in_time).cast("int"))
    last = F.max(F.struct("registered_at", "phone"))["phone"]
    versions = kept.groupBy("patient_id", "version", *FIXED, "address").agg(
        last.alias("phone"), F.min("registered_at").alias("start_date"))
    end = F.lead("start_date").over(Window.partitionBy("patient_id").orderBy("version"))
    versions = versions.withColumn("end_date", end).withColumn("is_current", F.col("end_date").isNull())
    columns = ["patient_id", "version", *FIXED, "phone", "address", "start_date", "end_date", "is_current"]
    return versions.select(*columns), rows.where("reject_reason is not null")


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """The full history of every patient; rejected registrations go to the quarantine."""
    versions, rejected = patient_versions(open_parquet(spark, f"{folder.rstrip('/')}/registrations.parquet"))
    rejected.write.mode("overwrite").parquet(zone(spark, "quarantine/registrations"))
    return versions


def _initial(a, b):
    """One name is only the first letter of the other, or one letter differs."""
    return ((F.least(F.length(a), F.length(b)) == 1) & (F.left(a, F.lit(1)) == F.left(b, F.lit(1)))) | (F.levenshtein(a, b) <= 1)


PERSON = (
    Attribute("first_name", _initial), Attribute("last_name", lambda a, b: F.levenshtein(a, b) <= 2), Attribute("date_of_birth"),
    Attribute("phone"), Attribute("address"), Attribute("gender"),
)
# Two records of one person agree in both attributes of at least one of these, unless nearly everything differs.
PERSON_BLOCKS = (("phone", "date_of_birth"), ("phone", "last_name"), ("phone", "first_name"), ("date_of_birth", "last_name"),
                 ("date_of_birth", "first_name"), ("address", "first_name"), ("address", "date_of_birth"))


def registered_twice(patients: DataFrame) -> DataFrame:
    """Pairs of patient ids that likely belong to one person: (patient_id, other_id, probability).

    A patient's rows are taken together first, the greatest value of each attribute counting. Names and addresses are
    compared without case and outer blanks, phones by their digits, genders by their first letter.
    """
    plain = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    people = patients.where("patient_id is not null").groupBy("patient_id").agg(*(F.max(x.name).alias(x.name) for x in PERSON))
    people = people.select(
        "patient_id", *(plain(c).alias(c) for c in ("first_name", "last_name", "address")), "date_of_birth",
        F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")).alias("phone"), F.left(plain("gender"), F.lit(1)).alias("gender"))
    found = link_records(stored(people, "people"), "patient_id", PERSON, PERSON_BLOCKS)
    return found.withColumnsRenamed({"a": "patient_id", "b": "other_id"})
