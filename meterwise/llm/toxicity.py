"""Toxicity scores from a chain of linear classifiers.

Categories are predicted one after another.  Each category's model sees the
words of a text and the probabilities of the categories before it.  During
training these come from models that did not see the row (out-of-fold), so a
later model does not learn to trust them more than they deserve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.llm.arrow_text import hash_prefix_sums, span_hashes, text_slices, words
from meterwise.llm.text import in_text_batches

#: Label columns in the order of the chain; a later one may lean on an earlier one.
CATEGORIES = ("quality", "toxic")
#: Most labelled documents that the models are fitted on, drawn by a hash of the id.
MAX_TRAINING_ROWS = 8_000
FOLDS = 4
THRESHOLD = 0.5
#: Hashed features: whole words and their first four bytes, which inflected words share.
BUCKETS = 2**20
STEM_BYTES = 4
#: Bytes of text whose words are hashed at once; the hashes take many times as much memory.
SLICE_BYTES = 500_000
#: Features that a model keeps, by how well they tell the classes apart.
KEPT_FEATURES = 2_000
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _features(texts: pa.Array):
    """For each slice of rows: (first row, last row + 1, sorted distinct row * BUCKETS + feature)."""
    for first, last, data, offsets in text_slices(texts, SLICE_BYTES):
        starts, ends, at = words(data, offsets, _LETTERS)
        sums = hash_prefix_sums(data, lower=True)
        whole = span_hashes(sums, starts, ends) >> np.uint64(44)
        stems = span_hashes(sums, starts, np.minimum(ends, starts + STEM_BYTES)) + np.uint64(1 << 50)
        stems = (stems * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        rows = np.repeat(np.arange(last - first, dtype=np.uint64) * np.uint64(BUCKETS), np.diff(at))
        yield first, last, np.unique(np.concatenate([rows + whole, rows + stems])).astype(np.int64)


@dataclass
class LinearModel:
    """Logistic regression over kept features and the chain's earlier probabilities."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, n: int, rows: np.ndarray, features: np.ndarray, before: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, self.weights[features], n) + before @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _fit(n: int, rows: np.ndarray, features: np.ndarray, before: np.ndarray, target: np.ndarray,
         steps: int = 200, penalty: float = 1e-4, rate: float = 0.1) -> LinearModel:
    """Fit on ``n`` rows by gradient steps with per-weight scaling (Adam)."""
    positive = max(target.sum(), 0)
    if positive in (0, n):
        return LinearModel(np.zeros(BUCKETS), np.zeros(before.shape[1]), -20.0 if positive == 0 else 20.0)
    seen = np.bincount(features, minlength=BUCKETS)
    hits = np.bincount(features, target[rows], BUCKETS)
    expected = seen * positive / n
    apart = (hits - expected) ** 2 / np.maximum(expected * (1 - positive / n), 1e-9)
    kept = np.argsort(-apart, kind="stable")[:KEPT_FEATURES]
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))
    use = place[features] >= 0
    rows, columns = rows[use], place[features[use]]
    width = len(kept)
    # features that tell the classes apart better get larger values, so that the penalty spares them
    value = (apart[kept] / max(apart.max(), 1e-9)) ** 0.25
    theta = np.zeros(width + before.shape[1] + 1)
    theta[-1] = np.log(positive / (n - positive))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        score = np.bincount(rows, (theta[:width] * value)[columns], n) + before @ theta[width:-1] + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / n
        slope = np.concatenate([np.bincount(columns, error[rows], width) * value, before.T @ error, [error.sum()]])
        slope[:-1] += penalty * theta[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[kept] = theta[:width] * value
    return LinearModel(weights, theta[width:-1].copy(), float(theta[-1]))


def _labelled_features(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str, text_col: str,
                       max_rows: int) -> pa.Table:
    sample = (labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("int").alias(f"_y{i}")
                                                           for i, c in enumerate(categories)])
              .dropna().dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(max_rows))

    def extract(batches):
        for batch in batches:
            for first, last, keys in _features(batch.column("text")):
                ends = np.searchsorted(keys, np.arange(last - first + 1) * BUCKETS)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys % BUCKETS, pa.int32()))
                held = [batch.column(f"_y{i}").slice(first, last - first) for i in range(len(categories))]
                yield pa.RecordBatch.from_arrays([*held, lists], [*[f"_y{i}" for i in range(len(categories))],
                                                                  "features"])

    # the sample has a fixed number of rows of a few numbers
    joined = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), F.col("_doc") == F.col("_id"))
    schema = ", ".join(f"_y{i} int" for i in range(len(categories))) + ", features array<int>"
    return joined.drop("_doc").mapInArrow(extract, schema).toArrow()


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, id_col: str = "doc_id",
              text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS, folds: int = FOLDS) -> list[LinearModel]:
    """Fit one model per category on at most ``max_rows`` labelled documents.

    Rows with a NULL label are left out.  A category without labels, or with
    one class only, gets that class for every text.
    """
    table = _labelled_features(docs, labels, categories, id_col, text_col, max_rows).combine_chunks()
    n = table.num_rows
    lists = table.column("features").to_pylist() if n == 0 else table.column("features").combine_chunks()
    features = np.zeros(0, np.int64) if n == 0 else lists.flatten().to_numpy()
    lengths = np.zeros(0, np.int64) if n == 0 else lists.value_lengths().to_numpy()
    rows = np.repeat(np.arange(n), lengths)
    fold = np.arange(n) % folds
    before, chain = np.zeros((n, 0)), []
    for i, _ in enumerate(categories):
        target = table.column(f"_y{i}").to_numpy().astype(float) if n else np.zeros(0)
        chain.append(_fit(n, rows, features, before, target))
        if i + 1 < len(categories):
            unseen = np.zeros(n)
            for k in range(folds):
                inside, numbered = fold != k, np.cumsum(fold != k) - 1
                use = inside[rows]
                model = _fit(int(inside.sum()), numbered[rows[use]], features[use], before[inside], target[inside])
                unseen[~inside] = model.probability(n, rows, features, before)[~inside]
            before = np.column_stack([before, unseen])
    return chain


def category_probabilities(text: Column, chain: list[LinearModel]) -> Column:
    """Probabilities of the chain's categories for a text, as an array in their order."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        found = np.zeros((len(texts), len(chain)))
        for first, last, keys in _features(texts):
            rows, features = keys // BUCKETS, keys % BUCKETS
            for i, model in enumerate(chain):
                found[first:last, i] = model.probability(last - first, rows, features, found[first:last, :i])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(chain), pa.int32()), found.ravel())

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   categories: tuple[str, ...] = CATEGORIES, threshold: float = THRESHOLD,
                   max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """The documents, unchanged, with ``category_probabilities`` and ``rejected``.

    ``rejected`` holds when the last category's probability reaches
    ``threshold``.  NULL and empty texts are never rejected.  Repeated rows each
    get the same result.  Labels may be missing for any document, or for all:
    then nothing is rejected.  Texts are scored whole.  Columns of the documents
    that have the name of a result are kept with ``input_`` before it.
    """
    docs = in_text_batches(docs).withColumnsRenamed(
        {name: f"input_{name}" for name in ("category_probabilities", "rejected")})
    chain = fit_chain(docs, labels, categories, id_col, text_col, max_rows)
    scored = docs.withColumn("category_probabilities", category_probabilities(F.col(text_col), chain))
    words_in = F.coalesce(F.length(F.trim(F.col(text_col))), F.lit(0)) > 0
    return scored.withColumn(
        "rejected", words_in & (F.element_at("category_probabilities", -1) >= threshold))
