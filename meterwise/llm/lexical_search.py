"""Ranked lexical search: the best-scoring documents of each query item, over a whole corpus.

Only words that an item holds can score, so each document is cut down to its bag:
how often it has each of these words, and a length factor.  Documents with equal
bags score alike for every item.  They form a class, which is scored once, and
only the classes that reach an item's top are expanded into their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import text_slices, word_array
from meterwise.llm.text import in_text_batches
from meterwise.session import materialize

#: Text of the items searched for at once.  More items are searched in several passes.
ITEM_BYTES = 64_000_000
#: Numbers in a table of classes and words, of which a task holds one at a time.
TABLE_CELLS = 4_000_000
#: Parts that the documents of one class are first ranked in.
MEMBER_PARTS = 64
#: Percentages of the length factor: the fixed share, and the share that follows the document's length.
FIXED_PERCENT, LENGTH_PERCENT = 25, 75

# A word holds ASCII letters, digits and any character beyond ASCII; A-Z count as a-z.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD_BYTE = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _WORD_BYTE[_first:_last + 1] = True


def _bag_batches(batch: pa.RecordBatch, vocabulary: pa.Array | None):
    """Per text: its number of words, and its vocabulary words with their counts as (word, count) pairs of int32.

    Without a vocabulary, the words themselves instead of the pairs.
    """
    for first, last, data, offsets in text_slices(batch.column("text")):
        words, bounds = word_array(_LOWER[data], offsets, _WORD_BYTE)
        ids = batch.column("id").slice(first, last - first)
        sizes = pa.array(np.diff(bounds), pa.int64())
        if vocabulary is None:
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([ids, sizes, lists], ["id", "n_words", "words"])
            continue
        codes = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy().astype(np.int64)
        row = np.repeat(np.arange(last - first), np.diff(bounds))[codes >= 0]
        pairs, counts = np.unique((row << 32) + codes[codes >= 0], return_counts=True)
        flat = np.column_stack([pairs & 0xFFFFFFFF, counts]).astype("<i4")
        ends = np.searchsorted(pairs >> 32, np.arange(last - first + 1)) * 8
        bags = pa.Array.from_buffers(pa.binary(), last - first,
                                     [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat)])
        yield pa.RecordBatch.from_arrays([ids, sizes, bags], ["id", "n_words", "bag"])


def _texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return in_text_batches(df).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _score_batches(batches, items, top: int):
    """The ``top`` classes of each item among the batches: (item, score, first_id, factor, bag).

    ``items`` lists each item's word numbers and their weights times counts.
    """
    best: dict[int, list] = {}
    spots = np.zeros(1 + max((int(words.max(initial=0)) for words, _ in items), default=0), np.int64)
    step = max(1, TABLE_CELLS // len(spots))
    for batch in batches:
        factors, firsts = batch.column("factor").to_numpy(), pc.fill_null(batch.column("first_id"), 2**63 - 1).to_numpy()
        bags = batch.column("bag")
        for begin in range(0, len(bags), step):
            part = bags.slice(begin, step).to_pylist()
            pairs = np.frombuffer(b"".join(part), "<i4").reshape(-1, 2).astype(np.int64)
            owner = np.repeat(np.arange(len(part)), [len(b) // 8 for b in part])
            # one row per word that occurs here; row 0 stays zero for those that do not
            present, rows = np.unique(pairs[:, 0], return_inverse=True)
            values = np.zeros((len(present) + 1, len(part)), np.int64)
            count = pairs[:, 1]
            values[rows + 1, owner] = 1_000_000_000 * count // (1000 * count + 8 * factors[begin + owner])
            spots[present] = np.arange(1, len(present) + 1)
            first = firsts[begin:begin + len(part)]
            for item, (words, weights) in enumerate(items):
                at = spots[words]
                scores = weights[at > 0] @ values[at[at > 0]]
                held = best.setdefault(item, [])
                found = np.flatnonzero(scores >= (-held[-1][0] if len(held) == top else 1))
                if len(found) > top:
                    found = found[np.lexsort((first[found], -scores[found]))[:top]]
                if len(found):
                    held += [(-int(scores[i]), int(first[i]), int(factors[begin + i]), part[i]) for i in found]
                    held.sort(key=lambda c: c[:2])
                    del held[top:]
            spots[present] = 0
    rows = [(item, -score, first, factor, bag) for item, held in best.items() for score, first, factor, bag in held]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                     ["item", "score", "first_id", "factor", "bag"])


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Search for items whose words fit into memory: (item_id, rank, doc_id, score)."""
    spark = docs.sparkSession
    asked = items.mapInArrow(lambda batches: (b for batch in batches for b in _bag_batches(batch, None)),
                             "id long, n_words long, words array<string>").collect()
    vocabulary = sorted({word for item in asked for word in item.words})
    number = {word: i for i, word in enumerate(vocabulary)}
    shared = spark.sparkContext.broadcast(vocabulary)

    def bags(batches):
        value_set = pa.array(shared.value, pa.string()).cast(pa.binary())
        for batch in batches:
            yield from _bag_batches(batch, value_set)

    found = materialize(docs.mapInArrow(bags, "id long, n_words long, bag binary"), "word-bags")
    size = found.where("n_words > 0").agg(F.count("*").alias("n"), F.sum("n_words").alias("l")).first()
    factor = F.expr(f"{FIXED_PERCENT}L + ({LENGTH_PERCENT}L * n_words * {size['n']}L) div {size['l'] or 1}L")
    scoring = found.where(F.length("bag") > 0).select("id", factor.alias("factor"), "bag")

    def holders(batches):
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("bag").to_pylist()), "<i4").reshape(-1, 2)
            counts += np.bincount(pairs[:, 0], minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], ["word", "holders"])

    holding = scoring.select("bag").mapInArrow(holders, "word int, holders long").groupBy("word").sum("holders")
    weight = np.zeros(len(vocabulary), np.int64)
    for word, held in holding.toLocalIterator():
        weight[word] = int(np.floor(1000 * np.log((2 * size["n"] + 2) / (2 * held + 1))))
    weighted = []
    for item in asked:
        words, counts = np.unique(np.array([number[w] for w in item.words], np.int64), return_counts=True)
        weighted.append((words, weight[words] * counts))
    queries = spark.sparkContext.broadcast(weighted)

    # grouping hashes the whole bag and compares it byte by byte
    classes = scoring.groupBy("factor", "bag").agg(F.min("id").alias("first_id"))
    scored = classes.mapInArrow(lambda batches: _score_batches(batches, queries.value, top),
                                "item int, score long, first_id long, factor long, bag binary")
    order = [F.desc("score"), F.asc("first_id")]
    scored = scored.withColumn("place", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    winners = materialize(scored.where(F.col("place") <= top), "best-word-bags")

    # a class can hold a large share of all documents: first rank its members in parts
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(MEMBER_PARTS - 1).cast("long")))
    winning = winners.select("factor", "bag").distinct().withColumn("part", parts)
    members = (scoring.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(MEMBER_PARTS)))
               .join(winning, ["factor", "bag", "part"], "left_semi"))
    for keys in (["factor", "bag", "part"], ["factor", "bag"]):
        by_id = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("id"))
        members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top)
    hits = winners.drop("place").join(members.drop("place", "part"), ["factor", "bag"])
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ids = spark.createDataFrame([(i, item.id) for i, item in enumerate(asked)], "item int, item_id long")
    return (hits.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
            .join(ids, "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` best-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    A word counts more the fewer documents hold it, and more the oftener a
    document has it, with less gain each time and less in long documents.  Scores
    are whole numbers, so runs agree.  Equal scores go by ascending id.

    Documents without a common word are left out, so an item can have fewer rows
    or none.  NULL and empty texts have no words.  Every row is a document of its
    own, also if its id or text is repeated; NULL ids come last.  Repeated items
    are each answered.  Other columns are ignored; empty tables give no rows.
    """
    texts = _texts(docs, id_col, text_col)
    asked = _texts(items, item_id_col, item_text_col)
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // ITEM_BYTES)
    if passes <= 1:
        return _search(texts, asked, top)
    part = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    found = [materialize(_search(texts, asked.where(part == i), top), "ranked-documents") for i in range(passes)]
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result
