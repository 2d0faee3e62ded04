"""Patient data for research: nobody can be singled out, and tables can still be joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.fernet import hmac_sha256
from custodia.operators.anonymity import anonymous_ranges
from custodia.sources.tables import stored


def pseudonym(column: str, key: str):
    """A name for an id that only the holder of `key` can find again: equal ids have equal names in all tables."""
    return F.lower(F.hex(hmac_sha256(key.encode(), F.encode(F.col(column).cast("string"), "UTF-8"))))


def no_show_extract(patients: DataFrame, appointments: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Every patient's missed appointments, with birth date and postal code as ranges that at least k patients share.

    Patients are alike in gender (F, M or unknown) and in which details are known before ranges are formed. Those of a
    kind with fewer than k are left out. Of several rows of a patient, the greatest known value of each detail counts.
    The key is used here and stored nowhere.
    """
    first = F.upper(F.left(F.trim("gender"), F.lit(1)))
    born = F.when(F.col("date_of_birth").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.expr("try_to_date(date_of_birth, 'yyyy-MM-dd')"))
    code = F.right("address", F.lit(5))
    people = patients.where("patient_id is not null").groupBy("patient_id").agg(
        F.max(F.when(first.isin("F", "M"), first)).alias("gender"), F.max(F.unix_date(born)).cast("long").alias("birth"),
        F.max(F.when(code.rlike("^[0-9]{5}$"), code)).cast("long").alias("postal"))
    kind = F.concat_ws(",", F.coalesce("gender", F.lit("?")), F.col("birth").isNull().cast("string"), F.col("postal").isNull().cast("string"))
    people = stored(people.withColumn("kind", kind), "people")
    # Patients without any detail need no ranges, only enough company: a row for each gender.
    bare = people.where("birth is null and postal is null")
    company = bare.groupBy("kind").agg(F.count("*").alias("n")).where(F.col("n") >= k).select("kind")
    ranges = anonymous_ranges(people.where("birth is not null or postal is not null"), "kind", ["birth", "postal"], k)
    found = people.alias("p").join(ranges.alias("r"), (F.col("p.kind") == F.col("r.kind")) & F.col("p.birth").eqNullSafe(F.col("r.birth")) & F.col("p.postal").eqNullSafe(F.col("r.postal")))
    found = found.select("patient_id", "gender", "from_birth", "to_birth", "from_postal", "to_postal").unionByName(
        bare.join(F.broadcast(company), "kind", "left_semi").select("patient_id", "gender"), allowMissingColumns=True)
    visits = appointments.groupBy("patient_id", "appointment_id").agg(F.max("no_show").alias("missed")).groupBy("patient_id").agg(
        F.count("appointment_id").alias("appointments"), F.count_if("missed").alias("no_shows"))
    day, digits = (lambda c: F.date_from_unix_date(F.col(c).cast("int"))), (lambda c: F.lpad(F.col(c).cast("string"), 5, "0"))
    return found.join(visits, "patient_id", "left").select(
        pseudonym("patient_id", key).alias("pseudonym"), "gender", day("from_birth").alias("birth_from"), day("to_birth").alias("birth_to"),
        digits("from_postal").alias("postal_from"), digits("to_postal").alias("postal_to"),
        F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"), F.coalesce("no_shows", F.lit(0)).cast("long").alias("no_shows"))
