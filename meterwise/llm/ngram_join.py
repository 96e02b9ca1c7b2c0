"""Set-similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two sets that are similar enough share at least one of each other's first few
shingles in any fixed order.  With a prefix longer by k shingles they share at
least k + 1 of them.  Each document picks the k that promises the least work:
frequent shingles in its prefix make candidates dear, and asking for more
shared ones thins them out.  Only pairs that share as many as asked are verified on their
whole sets.

A shingle that very many similar documents hold would make a pair of any two of
them.  Its holders are linked through one of them at a time.  Those that are still
in different groups after that are compared by small bitmaps of their sets: each
bit tells whether an odd number of shingles fall on it, so no more bits differ than
shingles do.  Only pairs whose bitmaps are close enough are listed.

The order puts rare shingles first.  Frequencies are counted over all documents
in a table of fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import SPACES, mix, text_slices, word_hashes, words
from meterwise.llm.components import connected_components
from meterwise.llm.text import in_text_batches
from meterwise.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Counters of shingle frequency; several shingles share one, which only affects speed.
COUNTERS = 2**21
#: Most shared shingles that a document may ask of its partners.
MOST_SHARED = 4
#: Holders of a prefix shingle up to which all their pairs are counted.
FEW_HOLDERS = 16
#: Passes that link the holders of other shingles through one of them, before the pairs left are listed.
HUB_ROUNDS = 1
#: 64-bit words in the bitmap of a set.
BITMAP_WORDS = 16
#: Bits that tell which documents are compared; several ids share one, which only affects speed.
WANTED_BITS = 2**26
_WORD = np.ones(256, bool)
_WORD[SPACES] = False


def _shingles(texts: pa.Array, size: int):
    """For each slice of rows: (first row, last row + 1, row of each shingle, shingle hashes), repeats included."""
    for first, last, data, offsets in text_slices(texts):
        starts, ends, at = words(data, offsets, _WORD)
        hashes = word_hashes(data, starts, ends, lower=True)
        n_words = np.diff(at)
        total = np.zeros(len(hashes), np.uint64)
        left = np.repeat(at[1:], n_words) - np.arange(len(hashes))  # words from here to the end of the row
        for k in range(size):
            more = np.flatnonzero(left > k)
            total[more] = total[more] * np.uint64(0xD6E8FEB86659FD93) + hashes[more + k]
        # a row with fewer words than a shingle is one shingle
        whole = np.repeat(n_words, n_words)
        begins = (left >= size) | ((whole < size) & (left == whole))
        yield first, last, np.repeat(np.arange(last - first), n_words)[begins], mix(total[begins])


def _shingle_sets(texts: pa.Array, size: int):
    """For each slice of rows: (first row, last row + 1, shingle hashes, row bounds); sorted, distinct per row."""
    for first, last, row, shingle in _shingles(texts, size):
        order = np.lexsort((shingle, row))
        row, shingle = row[order], shingle[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (shingle[1:] != shingle[:-1])
        row, shingle = row[new], shingle[new]
        yield first, last, shingle.view(np.int64), np.searchsorted(row, np.arange(last - first + 1))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) & np.uint64(COUNTERS - 1)).astype(np.int64)


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur; the table has a fixed size."""
    chunk = COUNTERS // 64

    def count(batches):
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, _, shingles in _shingles(batch.column("text"), size):
                seen += np.bincount(_counter(shingles), minlength=COUNTERS)
        if seen.any():
            parts = np.minimum(seen, 2**31 - 1).astype("<u4").reshape(-1, chunk)
            yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()),
                                              pa.array([x.tobytes() for x in parts])], ["part", "counts"])

    def add(key, table):
        total = np.zeros(chunk, np.int64)
        for counts in table.column("counts").to_pylist():
            total += np.frombuffer(counts, "<u4")
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()),
                         "counts": [np.minimum(total, 2**31 - 1).astype("<u4").tobytes()]})

    parts = (docs.select("text").mapInArrow(count, "part int, counts binary")
             .groupBy("part").applyInArrow(add, "part int, counts binary").collect())
    found = np.zeros((64, chunk), np.uint32)
    for part in parts:
        found[part["part"]] = np.frombuffer(part["counts"], "<u4")
    return found.ravel()


def _prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles by which a set is looked up, and how many of them a partner must share.

    A partner shares at least ``least`` shingles, so the first n - least + k in
    the common order hold k of them.
    """
    n = len(shingles)
    least = -(-n * percent // 100)
    seen = frequency[_counter(shingles)]
    reach = min(n, n - least + MOST_SHARED)
    order = np.lexsort((shingles, seen))[:reach]
    partners = np.cumsum(seen[order].astype(float))
    choices = np.arange(1, min(MOST_SHARED, least) + 1)
    # lookups cost a little for every entry; each shared shingle asked for halves the pairs to verify
    cost = partners[n - least + choices - 1] * (0.2 + 0.5 ** (choices - 1)) + (n - least + choices)
    asked = int(choices[np.argmin(cost)])
    return shingles[order[:n - least + asked]], asked


def _bitmaps(row: np.ndarray, shingles: np.ndarray, n: int) -> pa.ListArray:
    """For each of ``n`` sets, bits that tell whether an odd number of its shingles fall on them."""
    width = 64 * BITMAP_WORDS
    bit = (shingles.view(np.uint64) >> np.uint64(40)) % np.uint64(width)
    odd = np.bincount(row * width + bit.astype(np.int64), minlength=n * width).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BITMAP_WORDS, pa.int32()),
                                    pa.array(np.packbits(odd).view(np.int64)))


def _may_be_similar(percent: int) -> Column:
    """Whether sets of n and other_n shingles with these bitmaps can be similar enough; never false for similar ones."""
    differing = sum((F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("other_bitmap")[i]))
                     for i in range(BITMAP_WORDS)), F.lit(0))
    return differing * (100 + percent) <= (F.col("n") + F.col("other_n")) * (100 - percent)


def _wanted_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is a ``rep_id`` of ``wanted``.

    Most texts are compared with no other.  A bitmap of fixed size leaves nearly all of
    them out where they lie, so that only the rest travels to the join.
    """
    def bit(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(WANTED_BITS)) + 1  # Spark's bitmaps count from 1

    parts = wanted.select(bit("rep_id").alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    found = np.zeros((WANTED_BITS // 2**15, 2**12), np.uint8)
    for part in parts.collect():
        found[part["part"] - 1] = np.frombuffer(part["bits"], np.uint8)
    table = rows.sparkSession.sparkContext.broadcast(found.ravel())

    @F.arrow_udf("boolean")
    def occurs(bits: pa.Array) -> pa.Array:
        at = bits.to_numpy() - 1
        return pa.array((table.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return rows.where(occurs(bit("doc_id"))).join(wanted, F.col("doc_id") == F.col("rep_id"), "left_semi")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("rep_id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("rep_id").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(left, "a").join(right, "b")
            .where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that it reaches over similar pairs.

    Words end at white space and A-Z count as a-z.  A text with fewer words than
    a shingle is one shingle.  Texts without words, and NULL, have an empty set
    and stand alone.  Documents with equal sets are compared as one.  Other
    columns are ignored.  No pair is lost.
    """
    source = in_text_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    frequency = source.sparkSession.sparkContext.broadcast(_frequencies(source, shingle_words))

    def describe(batches):
        for batch in batches:
            for first, last, shingles, at in _shingle_sets(batch.column("text"), shingle_words):
                digest, prefixes, asked = [], [], []
                for i in range(last - first):
                    own = shingles[at[i]:at[i + 1]]
                    x = own.view(np.uint64)
                    digest.append(None if not len(own) else int(
                        np.bitwise_xor.reduce(mix(x * np.uint64(0x9E3779B97F4A7C15))).view(np.int64)))
                    prefix, k = _prefix(own, frequency.value, percent) if len(own) else (own, 0)
                    prefixes.append(prefix)
                    asked.append(k)
                bounds = np.concatenate([[0], np.cumsum([len(x) for x in prefixes])])
                flat = np.concatenate([*prefixes, np.zeros(0, np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(at), pa.int64()),
                     pa.array(digest, pa.int64()), pa.array(asked, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))],
                    ["doc_id", "n_shingles", "digest", "asked", "prefix"])

    described = materialize(source.mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest bigint, asked int, prefix array<bigint>"), "prefixes")
    same = ["digest", "n_shingles"]
    reps = described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep_id"))
    entries = (described.join(reps.select("rep_id"), F.col("doc_id") == F.col("rep_id"), "left_semi")
               .select(F.col("doc_id").alias("rep_id"), F.col("n_shingles").alias("n"), "asked",
                       F.explode("prefix").alias("shingle")))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    entries = materialize(entries.join(shared, "shingle"), "shared-shingles")
    fits = (F.col("n") * 100 >= F.col("other_n") * percent) & (F.col("other_n") * 100 >= F.col("n") * percent)

    few = entries.where(F.col("holders") <= FEW_HOLDERS)
    other = few.select("shingle", F.col("rep_id").alias("b"), F.col("n").alias("other_n"),
                       F.col("asked").alias("other_asked"))
    pairs = materialize(
        few.withColumnRenamed("rep_id", "a").join(other, "shingle").where((F.col("a") > F.col("b")) & fits)
        .groupBy("a", "b").agg(F.count("*").alias("common"), F.min(F.least("asked", "other_asked")).alias("least"))
        .where("common >= least").select("a", "b"), "pairs")
    # one row per document, so that looking up its group costs one row however many frequent shingles it has
    many = materialize(entries.where(F.col("holders") > FEW_HOLDERS).groupBy("rep_id", "n")
                       .agg(F.collect_list("shingle").alias("frequent")), "frequent-shingles")

    def sets_of(batches):
        for batch in batches:
            for first, last, shingles, at in _shingle_sets(batch.column("text"), shingle_words):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles)),
                     _bitmaps(np.repeat(np.arange(last - first), np.diff(at)), shingles, last - first)],
                    ["rep_id", "shingles", "bitmap"])

    wanted = (pairs.select(F.col("a").alias("rep_id")).unionByName(pairs.select(F.col("b").alias("rep_id")))
              .unionByName(many.select("rep_id")).distinct())
    sets = materialize(_wanted_rows(source.where("doc_id IS NOT NULL"), wanted)
                       .mapInArrow(sets_of, "rep_id bigint, shingles array<bigint>, bitmap array<bigint>"), "shingle-sets")
    links = materialize(_verified(pairs, sets, percent), "similar")
    groups = connected_components(links)

    def still_open(groups: DataFrame) -> DataFrame:
        """Frequent shingles whose holders are in several groups, with the group of each holder."""
        grouped = (many.join(groups, F.col("rep_id") == F.col("node"), "left")
                   .select(F.explode("frequent").alias("shingle"), "rep_id", "n",
                           F.coalesce("component", "rep_id").alias("component")))
        several = (grouped.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                   .where("x < y").select("shingle"))
        return materialize(grouped.join(several, "shingle"), "open-shingles")

    grouped = still_open(groups)
    for turn in range(HUB_ROUNDS + 1):
        if grouped.isEmpty():
            break
        if turn < HUB_ROUNDS:
            # one holder, another in each round, is compared with those of other groups
            holder = F.struct(F.xxhash64(F.lit(turn), "rep_id"), F.col("rep_id").alias("b"),
                              F.col("n").alias("other_n"), F.col("component").alias("other"))
            other = grouped.groupBy("shingle").agg(F.min(holder).alias("m")).select("shingle", "m.b", "m.other_n", "m.other")
        else:
            details = many.select("rep_id", "frequent").join(sets.select("rep_id", "bitmap"), "rep_id")
            grouped = grouped.join(details, "rep_id")
            other = grouped.select("shingle", F.col("rep_id").alias("b"), F.col("n").alias("other_n"),
                                   F.col("component").alias("other"), F.col("bitmap").alias("other_bitmap"),
                                   F.col("frequent").alias("other_frequent"))
            # a pair is listed once, under the first of the frequent shingles that it shares
            first = F.array_min(F.array_intersect("frequent", "other_frequent")) == F.col("shingle")
            fits = fits & (F.col("rep_id") > F.col("b")) & _may_be_similar(percent) & first
        pairs = (grouped.join(other, "shingle").where((F.col("component") != F.col("other")) & fits)
                 .select(F.greatest("rep_id", "b").alias("a"), F.least("rep_id", "b").alias("b")).distinct())
        links = materialize(_verified(pairs, sets, percent), "similar")
        if links.isEmpty():
            continue
        # the groups so far, as links to their smallest members, stand for all earlier links
        groups = connected_components(links.unionByName(groups.select(F.col("node").alias("a"),
                                                                      F.col("component").alias("b"))))
        if turn < HUB_ROUNDS:
            grouped = still_open(groups)
    final = (reps.join(groups, F.col("rep_id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "rep_id").alias("component_id")))
    return described.join(final, same, "left").select(
        F.col("doc_id").alias(id_col), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
