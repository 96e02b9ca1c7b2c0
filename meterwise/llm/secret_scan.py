"""Scanning a history of texts for secrets, each distinct text once.

Texts are addressed by their content.  A ledger table remembers which content
was scanned with which version of the rules; only unseen pairs are scanned, and
their findings are joined back to every path that holds the content.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.text import whole_text

#: Name, pattern, group whose length counts, least length. Matches are leftmost and do not overlap.
RULES = (
    ("assign",
     r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
)
#: Matches whose positions are added up at a time.
BLOCK_MATCHES = 500
SPAN = "struct<start:int,rule:int,kind:string,end:int>"


def rules_version(rules=RULES) -> str:
    """A version that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _rule_spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of one rule in code points, end exclusive.

    The pieces between matches and the matches alternate through the text, so
    their lengths add up to the positions.  They are added up in blocks of
    matches, then over the blocks: adding to an array copies it, which would
    take too long for one array of all matches of a text.
    """
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"),
        F.split(text, pattern, -1).alias("gap"),
    )
    lengths = F.transform(zipped, lambda m: F.struct(
        F.char_length(m["gap"]).alias("gap"), F.char_length(m["found"]).alias("found"),
        (F.char_length(m["counted"]) >= least).alias("long_enough")))

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("rule"), F.lit(kind).alias("kind"), end.alias("end"))

    def add_match(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["found"]
        found = F.when(match["long_enough"], F.array_append(state["spans"], span(start, end)))
        return F.struct(end.alias("at"), found.otherwise(state["spans"]).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + state["at"], s["end"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    def summed(matches: Column) -> Column:
        # the last entry is the text after the last match
        n = F.size(matches) - 1
        firsts = F.sequence(F.lit(1), n, F.lit(BLOCK_MATCHES))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        blocks = F.transform(firsts, lambda first: F.aggregate(
            F.slice(matches, first, F.least(F.lit(BLOCK_MATCHES), n - first + 1)), none, add_match))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("spans"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda state: state["spans"]))

    # inside transform, the matches are a variable and so are found once
    spans = F.transform(F.array(lengths), summed)[0]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def secret_spans(text: Column, rules=RULES) -> Column:
    """All spans found by the rules, in order of start, then rule."""
    return F.sort_array(F.concat(*[_rule_spans(text, i, *rule) for i, rule in enumerate(rules)]))


def scan_secrets(versions: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text",
                 rules=RULES) -> DataFrame:
    """Find secrets in every version of every path, scanning unseen content only.

    ``ledger`` is the folder of the ledger table; it is created when absent and
    gains a row per newly scanned content and rules version.  A run that stops
    before its write is committed leaves the ledger as it was.

    Returns one row per input row: the path, ``content_id`` (SHA-256 of the
    text) and ``spans`` (start, rule, kind, end; in code points, end exclusive;
    empty when nothing is found).  NULL texts are empty.  Repeated rows each get
    their result, rows without a path too.  Other columns are ignored.
    """
    spark = versions.sparkSession
    version = rules_version(rules)
    text = whole_text(F.col(text_col))
    held = versions.select(F.col(path_col).alias("path"), F.sha2(text, 256).alias("content_id"))
    schema = f"content_id string, rules string, spans array<{SPAN}>"
    spark.createDataFrame([], schema).write.mode("append").parquet(ledger)
    seen = spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)
    holders = held.groupBy("content_id").agg(F.min("path").alias("holder")).join(seen, "content_id", "left_anti")
    texts = versions.select(F.col(path_col).alias("path"), text.alias("text"),
                            F.sha2(text, 256).alias("content_id"))
    holders = holders.withColumnRenamed("content_id", "unseen_id")
    unseen = texts.join(
        holders, (F.col("content_id") == F.col("unseen_id")) & F.col("path").eqNullSafe(F.col("holder")), "left_semi")
    (unseen.select("content_id", F.lit(version).alias("rules"), secret_spans(F.col("text"), rules).alias("spans"))
     .write.mode("append").parquet(ledger))
    findings = (spark.read.schema(schema).parquet(ledger)
                .where((F.col("rules") == version) & (F.size("spans") > 0))
                .select("content_id", "spans").dropDuplicates(["content_id"]))
    return held.join(findings, "content_id", "left").select(
        F.col("path").alias(path_col), "content_id",
        F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
