"""Exact deduplication of documents that stays even when one text fills much of the corpus.

Documents are equal when their texts are identical after all white space is
deleted.  Copies are combined in three steps: inside each map task (partial
aggregation), then within salted groups of a digest, then over the salts'
winners.  Each step groups by digest and full content, so two texts are merged
only if they are the same, and a text with any number of copies reaches the
last step as at most one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import whole_text, without_whitespace

SALTS = 16
_LARGEST_ID = 2**63 - 1


def _priority(length: Column, row_id: Column) -> Column:
    """Text length, then the smaller id, in one decimal, so that combining stays a plain hash aggregate."""
    span = F.lit(str(10**20)).cast("decimal(21,0)")
    places = F.lit(_LARGEST_ID).cast("decimal(20,0)") - row_id.cast("decimal(20,0)")
    return (length.cast("decimal(10,0)") * span + places).cast("decimal(38,0)")


def _id_in(priority: Column) -> Column:
    places = priority % F.lit(str(10**20)).cast("decimal(21,0)")
    return (F.lit(_LARGEST_ID).cast("decimal(20,0)") - places).cast("long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS) -> DataFrame:
    """Group equal documents and choose the one that stays.

    Returns one row per input row: the id, ``keep_id`` (of the group's row with
    the longest original text, then the smallest id), ``group_size`` (rows in
    the group), ``kept`` and ``text_sha256`` (of the text without white space).

    NULL texts are empty, and all empty texts form one group.  A row without an
    id never wins against one with an id.  Rows repeated with the same id are
    one document: all of them carry ``kept``.  Other columns are ignored, so
    their names cannot clash.  An empty table gives an empty result.
    """
    content = without_whitespace(F.col(text_col))
    row_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_LARGEST_ID))
    length = F.char_length(whole_text(F.col(text_col)))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.sha2(content, 256).alias("digest"),
        F.xxhash64(content).alias("check"),
        content.alias("content"),
        _priority(length, row_id).alias("priority"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).alias("salt"),
    )
    salted = rows.groupBy("digest", "check", "content", "salt").agg(
        F.max("priority").alias("priority"), F.count("*").alias("n"))
    winners = salted.groupBy("digest", "check", "content").agg(
        F.max("priority").alias("priority"), F.sum("n").alias("group_size"))
    winners = winners.select("digest", "check", _id_in(F.col("priority")).alias("keep_id"), "group_size")
    return (
        rows.select("doc_id", "digest", "check").join(winners, ["digest", "check"])
        .select(
            F.col("doc_id").alias(id_col),
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id") == _LARGEST_ID).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts; columns are unchanged, whatever their names."""
    kept = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha")))
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(without_whitespace(F.col(text_col)), 256).alias("sha"),
                       F.struct("*").alias("row"))
    return (
        rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha") == F.col("kept_sha")), "left_semi")
        .dropDuplicates(["id", "sha"])
        .select("row.*")
    )
