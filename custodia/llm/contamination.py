"""Benchmark passages in training documents, found by winnowing.

A text is fingerprinted by hashing runs of words and keeping the smallest hash of every few neighbouring
runs. Two texts that share a window of ten words then share a fingerprint for certain. Only documents
that share one with an item are compared window by window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.linking import broadcast_if_small
from custodia.sources.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Digits, a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of one hashed run.
RUN = 6


def words(text: str) -> Column:
    """The words of a text in order; null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array())


def _slices(array: str, size: int, make) -> Column:
    """`make` applied to every run of `size` neighbours; a shorter array has none."""
    starts = F.sequence(F.lit(1), F.size(array) - (size - 1))
    return F.when(F.size(array) >= size, F.transform(starts, lambda i: make(F.slice(array, i, size))))


def fingerprints(rows: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, print) of rows with `words`, so that equal windows of each length share a print."""
    rows = rows.select(key, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = sorted({min(RUN, n) for n in lengths})
    rows = rows.select(key, *(F.coalesce(_slices("hashes", r, F.xxhash64), F.array()).alias(f"run{r}") for r in runs))
    kept = [F.coalesce(_slices(f"run{min(RUN, n)}", n - min(RUN, n) + 1, F.array_min), F.array()) for n in lengths]
    # An outer explode, as before a plain one Spark would compute the array once more to look for empty ones.
    return rows.select(key, F.explode_outer(F.array_distinct(F.concat(*kept))).alias("print")).where("print is not null")


def windows(rows: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, start, length, window) for every window of the given lengths."""
    each = (
        rows.select(key, F.posexplode(_slices("words", n, lambda w: F.array_join(w, " "))).alias("start", "window"))
        .withColumn("length", F.lit(n))
        for n in lengths
    )
    return reduce(DataFrame.unionByName, each)


def row_key(doc_id: str, text: str) -> Column:
    """Names a row by its id and text, so that null and repeated ids do no harm."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def contamination(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", window: int = 10,
) -> DataFrame:
    """How much of each document stands in a window of `window` words that it shares with an item.

    Returns per row of `docs`: key (see `row_key`), doc_id, n_words, n_hit (words inside a shared window),
    longest (words of the longest such window) and item_ids (the items with such windows, as strings in order). An item with fewer words is one
    window. Documents and items without words, and items without an id, match nothing.
    """
    known = items.select(F.col(item_id).cast("string").alias("item"), words(item_text).alias("words"))
    known = stored(known.where("item is not null and size(words) > 0"), "items")
    short = known.where(F.size("words") < window).select(F.size("words").alias("n")).distinct().collect()
    lengths = sorted({window} | {r.n for r in short})
    whole = F.when(F.size("words") < window, F.size("words")).otherwise(window)
    own = windows(known.withColumn("whole", whole).withColumn("item", F.struct("item", "whole")), "item", lengths)
    own = own.where("length = item.whole").select(F.col("item.item").alias("item"), "length", "window").distinct()
    prints = stored(fingerprints(known, "item", lengths).select("print").distinct(), "prints")

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("key", row_key("doc_id", "text"))
    read = rows.select("key", words("text").alias("words"))
    touched = fingerprints(read, "key", lengths).join(broadcast_if_small(prints), "print", "left_semi")
    touched = stored(touched.select("key").distinct(), "touched")
    suspects = stored(rows.join(broadcast_if_small(touched), "key", "left_semi").dropDuplicates(["key"]), "suspects")
    hits = windows(suspects.select("key", words("text").alias("words")), "key", lengths)
    hits = hits.join(stored(own, "windows"), ["length", "window"])
    found = hits.groupBy("key").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(start, start + length - 1)"))))).alias("n_hit"),
        F.max("length").alias("longest"),
        F.sort_array(F.collect_set("item")).alias("item_ids"),
    )
    return (
        rows.select("key", "doc_id", F.size(words("text")).cast("long").alias("n_words"))
        .join(broadcast_if_small(stored(found, "hits")), "key", "left")
        .select(
            "key", "doc_id", "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("longest", F.lit(0)).cast("long").alias("longest"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def without_contaminated(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 10, share: float = 0.5
) -> DataFrame:
    """The documents that share no `window` words in a row with an item, with all their columns.

    Items with fewer words also stand in harmless texts; a document goes if shared passages make up `share` of it.
    """
    found = contamination(docs, items, doc_id, text, window=window)
    found = found.where((F.col("longest") >= window) | (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words")))
    found = found.select(F.col("key").alias("_hit")).distinct()
    found = broadcast_if_small(stored(found, "contaminated"))
    return docs.join(found, row_key(doc_id, text) == found["_hit"], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark items, and in which."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
