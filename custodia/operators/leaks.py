"""Protected values that can still be read in columns which a protection policy leaves as they are.

A value is found in a text if it occurs there, case ignored, with no letter or digit directly before or after it. Its
words are then whole words of the text, in the same order. So values and texts are joined by runs of words, and only the
pairs that share one are compared in full: no value is tried on every text. Of a text only the runs travel that begin like
some value, which are few.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.operators.protect import Policy, unprotected_text_columns
from custodia.sources.tables import broadcast_if_small, stored

# Shorter values are ignored: they occur by chance.
SHORTEST = 4
# Runs of so many words are compared before the full text, each joined from two shorter ones; a value by its longest run.
_LENGTHS = {2: (1, 1), 3: (2, 1), 4: (2, 2), 8: (4, 4), 16: (8, 8), 32: (16, 16), 64: (32, 32)}
_WORD = r"[\p{L}\p{Nd}]+"
_GAP = r"[^\p{L}\p{Nd}]{%d,}" % SHORTEST


def _runs(df: DataFrame, text: str) -> DataFrame:
    """Adds `_r1`, `_r2`, ...: hashes of the runs of 1, 2, ... words that start at each word of the text."""
    df = df.withColumn("_r1", F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    for n, (first, second) in _LENGTHS.items():
        a, b = F.col(f"_r{first}"), F.col(f"_r{second}")
        starts = F.greatest(F.size("_r1") - (n - 1), F.lit(0))
        df = df.withColumn(f"_r{n}", F.zip_with(F.slice(a, F.lit(1), starts), F.slice(b, F.lit(first + 1), starts), lambda x, y: F.xxhash64(x, y)))
    return df


def _gap(characters: Column) -> Column:
    return F.xxhash64(characters, F.lit("gap"))


def _value_keys(values: DataFrame) -> DataFrame:
    """(value, start, length, run): the first word of each value and the longest run that starts there.

    For a value without any word both are its first characters.
    """
    longest = F.coalesce(*(
        F.when(F.size(f"_r{n}") > 0, F.struct(F.lit(n).alias("length"), F.get(f"_r{n}", F.lit(0)).alias("run"))) for n in reversed((1, *_LENGTHS))
    ), F.struct(F.lit(1).alias("length"), _gap(F.substring("value", 1, SHORTEST)).alias("run")))
    found = _runs(values, "value").select("value", F.get("_r1", F.lit(0)).alias("start"), longest.alias("longest"))
    return found.select("value", F.coalesce("start", "longest.run").alias("start"), "longest.length", "longest.run")


def _gaps(text: str) -> Column:
    """Hashes of every few characters in a row between the words of a text."""
    pieces = lambda gap: F.transform(F.sequence(F.lit(1), F.length(gap) - (SHORTEST - 1)), lambda i: _gap(F.substr(gap, i, F.lit(SHORTEST))))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_GAP), F.lit(0)), pieces))


def _text_runs(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """(text_id, run): the runs of the texts that begin with the first word of a value and are as long as its run."""
    words = F.transform(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w))
    used = texts.select(F.explode(F.concat(words, _gaps("text"))).alias("start")).distinct()
    starts = stored(keys.select("start", "length").distinct().join(used, "start", "left_semi"), "starts")
    runs = _runs(texts, "text")
    by_word = F.arrays_zip("_r1", *(f"_r{n}" for n in _LENGTHS))
    by_gap = F.transform(_gaps("text"), lambda g: F.struct(g.alias("_r1"), *(F.lit(None).cast("long").alias(f"_r{n}") for n in _LENGTHS)))
    runs = runs.select("text_id", F.inline(F.concat(by_word, by_gap))).withColumnRenamed("_r1", "start")
    run = F.coalesce(F.when(F.col("length") == 1, F.col("start")), *(F.when(F.col("length") == n, F.col(f"_r{n}")) for n in _LENGTHS))
    return runs.join(broadcast_if_small(starts), "start").select("text_id", run.alias("run")).where("run is not null")


def readable_values(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Per readable text column and policy column: rows that hold a protected value, and different values found.

    Values are pooled over all tables by the name of their column, without outer blanks. Blanks and punctuation inside a
    value must match exactly. Texts and values that are null hold nothing. Equal texts of a column are searched once.
    """
    values, texts = [], []
    for name, df in tables.items():
        own = policy.for_table(name)
        protected = [c for c in own.masked_in(df) + own.encrypted_in(df) if isinstance(df.schema[c].dataType, T.StringType)]
        entry = lambda c, as_name, value: F.struct(F.lit(c).alias(as_name), F.lower(value).alias("value"))
        if protected:
            values.append(df.select(F.inline(F.array(*[entry(c, "policy_column", F.trim(F.col(f"`{c}`"))) for c in protected]))))
        readable = unprotected_text_columns(df, own)
        if readable:
            texts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*[entry(c, "column_name", F.col(f"`{c}`")) for c in readable]))))
    spark = next(iter(tables.values())).sparkSession
    if not values or not texts:
        return spark.createDataFrame([], "table_name string, column_name string, policy_column string, row_count bigint, value_count bigint")
    values = reduce(DataFrame.unionByName, values).where(F.length("value") >= SHORTEST).distinct()
    texts = reduce(DataFrame.unionByName, texts).where(F.length("value") >= SHORTEST).withColumnRenamed("value", "text")
    places = texts.groupBy("table_name", "column_name", "text").agg(F.count(F.lit(1)).alias("n"))
    # The table is stored, so its numbers stay the same.
    places = stored(places.withColumn("text_id", F.monotonically_increasing_id()), "searched_texts")

    # One row per value, however many columns hold it; the long texts stay behind while runs are joined.
    keys = stored(_value_keys(values.select("value").distinct()), "value_keys")
    near = _text_runs(places.select("text_id", "text"), keys).join(keys.select("run", "value"), "run").select("text_id", "value").distinct()
    # Lower-cased values hold no \E, so they can be quoted as they are.
    whole = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), "value", F.lit(r"\E(?![\p{L}\p{Nd}])"))
    found = stored(places.select("text_id", "text").join(near, "text_id").where(F.rlike("text", whole)).select("text_id", "value").join(values, "value"), "found_values")

    keys = ["table_name", "column_name", "policy_column"]
    where = places.select("table_name", "column_name", "text_id", "n")
    rows = where.join(found.select("text_id", "policy_column").distinct(), "text_id").groupBy(*keys).agg(F.sum("n").alias("row_count"))
    different = where.join(found, "text_id").select(*keys, "value").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("value_count"))
    return rows.join(different, keys).select(*keys, "row_count", "value_count")
