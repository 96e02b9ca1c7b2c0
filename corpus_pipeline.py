"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept.  Its result is
written as Parquet and read again, so a lost executor or a stop costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.exact_dedup import drop_exact_duplicates
from meterwise.llm.mixing import mix_sources, repeat_documents
from meterwise.llm.ngram_join import similar_documents
from meterwise.llm.packing import pack_documents
from meterwise.llm.toxicity import score_toxicity
from meterwise.session import materialize

#: The vocabulary file, in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


#: Columns of the documents that stages read.
READ_COLUMNS = ("doc_id", "text", "source")


def _others_aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no stage reads in one, so that their names clash with none of a stage's own."""
    others = [c for c in docs.columns if c not in READ_COLUMNS]
    return docs.select(*READ_COLUMNS, F.struct(*others).alias("others")) if others else docs


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``_others_aside`` with the columns of ``docs`` again."""
    return rows.select(*[c if c in READ_COLUMNS else F.col("others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifiers, trained on the labelled ones, do not reject.

    Texts that are NULL or empty stay, and so do all without labels to learn from.
    """
    scored = score_toxicity(_others_aside(docs), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _restored(scored.where(~F.col("rejected")), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; NULL and empty texts are equal."""
    return _restored(drop_exact_duplicates(_others_aside(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8 or more."""
    kept = (similar_documents(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept_id")))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, left out or cut so that every source meets its target."""
    return _restored(repeat_documents(_others_aside(docs), mix_sources(docs)), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
