"""Runners of the corpus jobs over a folder of tables: functions of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.embedding_dedup import near_duplicate_vectors
from meterwise.llm.exact_dedup import exact_duplicates
from meterwise.llm.fm_index import remove_repeated_passages
from meterwise.llm.genetic_packing import pack_tightly
from meterwise.llm.lexical_search import rank_documents
from meterwise.llm.mixing import mix_sources
from meterwise.llm.ngram_join import similar_documents
from meterwise.llm.packing import pack_documents
from meterwise.llm.secret_scan import scan_secrets
from meterwise.llm.sharding import shard_records
from meterwise.llm.suffix_array import remove_repeated_bytes
from meterwise.llm.toxicity import score_toxicity
from meterwise.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents: counts per kind and the spans found."""
    found = scan_secrets(_table(spark, folder, "documents"), scratch_path(spark, "secret-ledger"))
    spans = F.col("spans")
    listed = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in sixteen shards of near-equal bytes."""
    return shard_records(_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents, learned from the labelled ones."""
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.select("doc_id", F.element_at("category_probabilities", -1).alias("toxicity"),
                         F.col("rejected").alias("toxic"))


def _vocabulary() -> str:
    """The lower-case word vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 4096 tokens of the lower-case word vocabulary."""
    return pack_documents(_table(spark, folder, "documents"), _vocabulary())


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into as few sequences of 4096 tokens as possible, cutting only longer ones."""
    return pack_tightly(_table(spark, folder, "documents"), _vocabulary())


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95 or more, and the one of each group that stays."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word shingles at a Jaccard similarity of 0.9 or more."""
    return similar_documents(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents without passages of 13 words that an earlier document has."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents without strings of 50 bytes that an earlier document has."""
    left = remove_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by the words they have in common."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Tokens of a text: the longest runs of characters without the Unicode property White_Space.
TOKEN = r"\P{IsWhite_Space}+"


def document_token_budget(spark: SparkSession, folder: str, mixed: DataFrame | None = None) -> DataFrame:
    """Documents and white-space tokens per source and language, to plan training runs.

    ``mixed`` is the mixed corpus, by default the documents as they are.  A document
    counts as often as it is there; without text it has no tokens.  NULL is a source
    and a language of its own.
    """
    docs = _table(spark, folder, "documents") if mixed is None else mixed
    tokens = F.coalesce(F.regexp_count("text", F.lit(TOKEN)), F.lit(0)).cast("long")
    return docs.groupBy("source", "lang").agg(F.count("*").alias("documents"), F.sum(tokens).alias("tokens"))
