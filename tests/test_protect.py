import base64

import pytest
from pyspark.sql import functions as F

from custodia.functions import fernet
from custodia.operators import protect as X

# Published test vector of the Fernet specification.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = ("gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA==")
KEY = base64.urlsafe_b64encode(bytes(range(32))).decode()


def test_spec_vector(spark):
    df = spark.createDataFrame([("hello",)], "s string")
    token = df.select(fernet.encrypt(F.col("s"), F.lit(bytes(range(16))), SPEC_KEY, 499162800)).first()[0]
    assert token == SPEC_TOKEN
    assert df.select(fernet.decrypt(F.lit(SPEC_TOKEN), SPEC_KEY)).first()[0] == "hello"


def test_mask_examples(spark):
    df = spark.createDataFrame([(None, None), ("", 12345.0), ("ab", float("nan")), ("abc", 7.0), (" 419 555", None),
                                ("Ñø", None), ("Ñøx", None)], "s string, d double")
    out = X.mask_columns(df, ["s", "d"]).collect()
    assert [r.s for r in out] == [None, "****", "****", "ab****", " 4****", "****", "Ñø****"]
    assert [r.d for r in out] == [None, "12****", None, "7.****", None, None, None]
    ints = spark.createDataFrame([(12345,), (7,), (None,)], "n int")
    assert [r.n for r in X.mask_columns(ints, ["n"]).collect()] == ["12****", "****", None]


def test_encrypt_round_trip_and_laws(spark):
    values = [("1",), ("same",), ("same",), (None,), ("ünïcødé\nline",), ("x" * 15,), ("",)]
    df = spark.createDataFrame(values, "v string").withColumn("id", F.monotonically_increasing_id())
    enc = X.encrypt_columns(df, ["v"], KEY).cache()
    rows = enc.collect()
    assert rows[3].v is None
    assert rows[1].v != rows[2].v
    assert len(rows[5].v) == 100 and len(rows[0].v) == 100
    back = X.decrypt_columns(enc, ["v"], KEY).orderBy("id").collect()
    assert [r.v for r in back] == [v[0] for v in values]


def test_decrypt_passes_through_invalid(spark):
    df = spark.createDataFrame([("plain text",)], "v string")
    token = X.encrypt_columns(df, ["v"], KEY).first().v
    altered = token[:19] + ("A" if token[19] != "A" else "B") + token[20:]
    probe = spark.createDataFrame([(token,), (altered,), ("plain text",), ("gAAAA",), (None,)], "v string")
    assert [r.v for r in X.decrypt_columns(probe, ["v"], KEY).collect()] == [
        "plain text", altered, "plain text", "gAAAA", None]
    wrong = fernet.new_key()
    assert X.decrypt_columns(probe, ["v"], wrong).first().v == token


def test_apply_policy_keeps_order_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, "Ann", "A-1", 10)], "id int, first_name string, national_id string, cost int")
    policy = X.Policy(masked=("first_name", "street"), encrypted=("national_id", "diabetes"))
    out = X.apply_policy(df, policy, KEY)
    assert out.columns == df.columns
    r = out.first()
    assert (r.id, r.first_name, r.cost) == (1, "An****", 10)
    assert X.decrypt_columns(out, ["national_id"], KEY).first().national_id == "A-1"
    with pytest.raises(ValueError):
        X.apply_policy(df, policy, None)


def test_reveal_for_role_and_audit(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"N{i:03d}") for i in range(25)], "id int, national_id string")
    policy = X.Policy(encrypted=("national_id",))
    secured = X.apply_policy(df, policy, KEY)
    audit = f"{scratch_dir}/audit"
    roles = {"doc": "doctor", "ana": "analyst"}
    shown = X.reveal_for_role(secured, policy, KEY, "doc", roles, ("doctor",), 10, audit).collect()
    assert len(shown) == 10 and all(r.national_id == f"N{r.id:03d}" for r in shown)
    assert X.reveal_for_role(secured, policy, KEY, "ana", roles, ("doctor",), 10, audit).count() == 0
    assert X.reveal_for_role(secured, policy, KEY, "stranger", roles, ("doctor",), 10, audit).count() == 0
    actions = [(r.user, r.action) for r in X.read_audit(spark, audit).collect()]
    assert actions == [("doc", "decrypt_data"), ("ana", "decrypt_denied"), ("stranger", "decrypt_denied")]


def test_secure_tables_manifest(spark, scratch_dir):
    a = spark.createDataFrame([(1, "Ann", "x"), (1, "Ann", "x")], "id int, first_name string, note string")
    b = spark.createDataFrame([(2, "secret")], "id int, national_id string")
    policy = X.Policy(masked=("first_name",), encrypted=("national_id",))
    rows = {r.table_name: r for r in X.secure_tables({"a": a, "b": b}, policy, KEY, scratch_dir).collect()}
    assert (rows["a"].row_count, rows["a"].masked_columns, rows["a"].unprotected_columns) == (2, ["first_name"], ["note"])
    assert rows["b"].encrypted_columns == ["national_id"] and rows["b"].status == "ok"
    assert spark.read.parquet(f"{scratch_dir}/a").count() == 2


def test_import_text_log(spark, scratch_dir):
    # Audit lines made up for the test.
    lines = ["2026-05-03 07:12:09.118204 | system | run_security", "2026-05-03 09:40:51 | doctor | decrypt_data"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch_dir}/log.txt")
    X.import_text_log(spark, f"{scratch_dir}/log.txt", f"{scratch_dir}/audit")
    rows = X.read_audit(spark, f"{scratch_dir}/audit").collect()
    assert [(r.user, r.action) for r in rows] == [("system", "run_security"), ("doctor", "decrypt_data")]
    assert rows[0].timestamp.microsecond == 118204
