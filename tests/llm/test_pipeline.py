"""The corpus pipeline, stage by stage, on small documents made up for the test."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES
from meterwise.llm import packing, toxicity


def _prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice([f"word{i}" for i in range(300)], n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("run-tables"))
    clean = [(i, _prose(i)) for i in range(60)]
    toxic = [(100 + i, _prose(200 + i) + " vile slur vile hateful slur vile") for i in range(40)]
    copies = [(200, _prose(1)), (201, _prose(1).replace(" ", "\n")), (202, _prose(2) + " added"), (203, None), (204, "")]
    rows = [(i, text, "en", f"s{i % 3}", 1, "kept", i % 2 == 0, i) for i, text in clean + toxic + copies]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _sha string, "
                          "rejected boolean, _cut long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i, _ in clean[:40] + toxic[:30]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = {}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_sha", "rejected", "_cut"]
        rows = docs.collect()
        assert all(r._sha == "kept" and r.rejected == (r.doc_id % 2 == 0) and r._cut == r.doc_id for r in rows)
        found[name] = {r.doc_id for r in rows}
        docs = spark.createDataFrame(rows, docs.schema)
    kept = found["toxicity"]
    assert kept >= {*range(60), 200, 201, 202, 203, 204} and not kept & set(range(100, 130))
    kept = found["exact dedup"]
    assert len(kept & {1, 200, 201}) == 1 and len(kept & {203, 204}) == 1 and {2, 202} <= kept
    assert len(found["n-gram Jaccard join"] & {2, 202}) == 1 and set(range(3, 60)) <= found["n-gram Jaccard join"]
    assert found["mixing sources to target weights"] <= found["n-gram Jaccard join"]


def test_whole_pipeline_packs_what_is_left(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert packed and all(r.length == len(r.ids) <= 4096 for r in packed)
    assert not {r.doc_id for r in packed} & set(range(100, 130))


class _Letters:
    """Gives each word one id per letter."""

    def encode_batch(self, words, add_special_tokens):
        return [SimpleNamespace(ids=[ord(x) for x in word]) for word in words]


def _tokens(texts):
    return sum(len(piece) - 1 for _, _, piece, _ in packing._token_pieces(_Letters(), packing._KnownWords(), texts, 4096, 1))


def _words(texts):
    return sum(len(keys) for _, _, keys in toxicity._features(texts))


@pytest.mark.parametrize("work", [_tokens, _words])
def test_memory_does_not_grow_with_the_batch(work):
    """Stages share their workers, so what one takes at most is missing for all."""
    peaks, found = [], []
    for rows in (600, 2400):
        texts = pa.array(["ab cd ef gh ij " * 60] * rows)
        work(texts)
        tracemalloc.start()
        found.append(work(texts))
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert found[1] == 4 * found[0] > 0
    assert peaks[1] < 2 * peaks[0]
