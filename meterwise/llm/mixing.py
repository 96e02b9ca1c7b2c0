"""Mixing document sources to target weights.

Every source gets a share of the corpus by weight, but no source is repeated
more often than ``max_epochs`` times.  What a capped source cannot use is shared
among the others by weight until every target is feasible (water-filling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.text import WORD, whole_text, word_count
from meterwise.session import materialize

#: Weights dealt to the sources in code-point order, repeating.
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 17
#: Slots that a source's documents are dealt into; each slot is ordered by one task.
SLOTS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Feasible targets for a table of (source, source_size).

    Sources are taken in the order of size cap per unit of weight.  Once those
    before a source are clamped, the rest share ``level`` per unit of weight;
    the level rises while sources are clamped and falls afterwards, so its
    maximum is the final one.  Returns source, source_size and target.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(everything)
    ranked = sizes.select(
        "source", "source_size",
        F.element_at(dealt, (rank - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("cap"),
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .select("source", "source_size",
                F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED, slots: int = SLOTS) -> DataFrame:
    """How much of each document the mix takes.

    Returns one row per input row: the id, the source, ``size`` (words),
    ``source_size``, ``target`` (words for its source) and ``taken`` (words the
    mix takes of this document, repetitions counted).  Every document is taken
    a whole number of times; the fraction left over goes to documents in seeded
    random order until the target is met, and the last one is cut to fit.  A
    source's taken words so differ from its target by less than one word.

    NULL sources form a source of their own, NULL or empty texts have size 0
    and take nothing.  Rows repeated with one id are counted as often as they
    occur.  Other columns are ignored.  The same input and seed give the same
    result.
    """
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
            word_count(F.col(text_col)).alias("size"), draw.alias("draw"),
            F.pmod(F.shiftright(draw, 20), F.lit(slots)).alias("slot"),
        ),
        "mix-sizes",
    )
    per_slot = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(per_slot.groupBy("source").agg(F.sum("slot_size").alias("source_size")),
                             weights, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slot.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    plan = (
        offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select(F.col("o.source").alias("plan_source"), F.col("o.slot").alias("plan_slot"),
                "slot_start", "source_size", "target")
    )
    in_slot = (Window.partitionBy("source", "slot").orderBy("draw", "doc_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(in_slot), F.lit(0)))
    epochs = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    whole = F.coalesce(epochs, F.lit(0))
    extra = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    cut = F.greatest(F.lit(0), F.least("size", extra - F.col("slot_start") - F.col("before")))
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slot") == F.col("plan_slot")))
        .select(F.col("doc_id").alias(id_col), F.col("source").alias(source_col), "size", "source_size",
                "target", (whole * F.col("size") + cut).cast("long").alias("taken"))
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged.

    A document that the mix takes in part is cut to its first words, joined by
    one space.  Documents of which nothing is taken are left out, except those
    without words: they have no size to balance and stay once.  Columns may have
    any names.
    """
    shares = mix.select(F.col(id_col).alias("_id"), F.col("size").alias("_size"),
                        F.col("taken").alias("_taken")).dropDuplicates(["_id"])
    text = F.col("_row")[text_col]
    whole = F.when(F.col("_size") == 0, 1).otherwise(F.floor(F.try_divide("_taken", "_size")))
    rest = F.when(F.col("_size") == 0, 0).otherwise(F.col("_taken") % F.greatest("_size", F.lit(1)))
    copies = F.concat(
        F.array_repeat(F.lit(0), whole.cast("int")),
        F.when(rest > 0, F.array(rest.cast("int"))).otherwise(F.array().cast("array<int>")),
    )
    first_words = F.array_join(
        F.slice(F.regexp_extract_all(whole_text(text), F.lit(WORD), F.lit(0)), F.lit(1), F.col("_cut")), " ")
    return (
        docs.select(F.struct("*").alias("_row")).join(shares, F.col("_row")[id_col].eqNullSafe(F.col("_id")))
        .withColumn("_cut", F.explode(copies))
        .select(*[F.when(F.col("_cut") > 0, first_words).otherwise(text).alias(c) if c == text_col
                  else F.col("_row")[c].alias(c) for c in docs.columns])
    )
