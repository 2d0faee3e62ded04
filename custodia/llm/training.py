"""Which rows a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About `limit` of the rows, or all if there are fewer, chosen by a hash of `key`.

    The same rows are chosen however the table is partitioned.
    """
    share = limit / max(rows.count(), limit)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, limit: int, folds: int = 5
) -> DataFrame:
    """(text, label) of at most about `limit` labelled documents outside the held-out fold.

    The labels that are joined are bounded by `limit`, so they are broadcast and no text is shuffled.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    known = bounded_sample(known.where(~held_out("id", folds)).dropDuplicates(["id"]), "id", limit)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    return texts.join(F.broadcast(known), "id").select("text", "label")
