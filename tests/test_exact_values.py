"""Values that must come out exactly, whatever their size, form or order."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from custodia.functions.datetime import parse_utc_text
from custodia.functions.numbers import ratio_half_up
from custodia.functions.text import as_text
from custodia.operators import profile as P
from custodia.operators import report as R
from custodia.operators.ordering import cumulative_counts, number_rows
from custodia.sources.sinks import append_load


def test_ratio_of_large_counts_is_not_rounded_twice(spark):
    rows = [(5_555_495, 9_999_991, 0.5555), (1, 32, 0.0313), (3, 20_000, 0.0002), (0, 0, 0.0), (10**15, 10**15, 1.0)]
    df = spark.createDataFrame(rows, "n long, d long, expected double")
    for r in df.withColumn("got", ratio_half_up(F.col("n"), F.col("d"))).collect():
        assert r.got == r.expected


def test_doubles_are_written_out_in_full(spark):
    cases = {1e30: "1" + "0" * 30, -1.25e-9: "-0.00000000125", 1.2345678912e7: "12345678.912", 1e7: "10000000",
             0.5: "0.5", 1e-13: "0.0000000000001", 2e-13: "0.0000000000002", 123.0: "123.0"}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    assert [r.t for r in df.select(as_text(F.col("v"), df.schema["v"].dataType).alias("t")).collect()] == list(cases.values())


def test_date_text_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2026-01-02",), ("2026-01-02\n",), ("2026-01-02 03:04:05",)], "t string")
    assert [r.ok for r in df.select(parse_utc_text(F.col("t")).isNotNull().alias("ok")).collect()] == [True, False, True]


def test_run_ids_stay_text_and_saved_times_are_utc(spark, scratch_dir):
    checks = spark.createDataFrame([("t", "m", 1, 2, 0.5, "FAIL")], R.CHECK_COLUMNS)
    at = datetime(2026, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
    assert [r.run_id for r in R.write_report(checks, f"{scratch_dir}/runs", "007", at).collect()] == ["007"]
    header = "Table,Metric,Error_Count,Total,Error_Rate,Status,run_id,timestamp"
    with open(f"{scratch_dir}/old.csv", "w") as file:
        file.write(f"{header}\nt,m,1,2,0.5,FAIL,8,2026-05-06 07:08:09.250000\nt,m,1,2,0.5,FAIL,9,2026-05-06T07:08:09\n")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = R.read_csv_reports(spark, f"{scratch_dir}/old.csv").select(F.unix_micros("run_ts").alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(r.us - int(at.timestamp()) * 1_000_000 for r in got) == [0, 250_000]


def test_pivot_has_every_metric_that_is_asked_for(spark):
    report = spark.createDataFrame([("t", "own_check", 0.25)], "table string, metric string, error_rate double")
    assert R.error_rate_pivot(report, ["own_check", "absent"]).collect()[0].asDict() == {"table": "t", "own_check": 0.25, "absent": 0.0}


def test_append_after_an_empty_first_load_and_with_repeats(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    target = f"{scratch_dir}/fact"
    spark.createDataFrame([], "k long").sparkSession._jvm.java.io.File(target).mkdirs()  # what an aborted first write leaves
    assert append_load(rows, target, ["k"]).count() == 2
    assert append_load(rows, target, ["k"]).count() == 2
    with pytest.raises(ValueError, match="business key"):
        append_load(spark.createDataFrame([(5, "a"), (5, "b")], "k long, v string"), target, ["k"])


def test_numbers_and_ranks_with_a_hot_first_value(spark):
    rows = [(7 if i % 10 else i, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(7)
    numbered = number_rows(df, ["a", "b"], start=100)
    assert [r.position for r in numbered.orderBy("a", "b").collect()] == list(range(101, 4101))
    largest = numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 2000
    counts = df.groupBy("a").count().withColumnRenamed("count", "n").withColumn("g", F.lit("x"))
    ranks = {r.a: (r.before, r.through) for r in cumulative_counts(counts, ["g"], "a").collect()}
    assert ranks[0] == (0, 1) and ranks[7] == (1, 3601) and max(t for _, t in ranks.values()) == 4000


def test_timestamps_without_zone_and_sketched_counts(spark):
    df = spark.range(50_000).select("id", F.expr("timestamp_ntz'2026-01-01 12:00:00' + make_interval(0,0,0,id % 3)").alias("at"))
    dates = P.profile_datetime({"t": df}).collect()
    assert [(r.column_name, r.n, r.span_days, r.distinct_days) for r in dates] == [("at", 50_000, 2, 3)]
    found = {r.column_name: r.approx_distinct for r in P.approx_profile_cardinality({"t": df}).collect()}
    assert found["at"] == 3 and abs(found["id"] - 50_000) < 1500
