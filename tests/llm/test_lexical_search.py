"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from meterwise.llm import lexical_search
from meterwise.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain_ranking(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(b.values()) for _, b in bags]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    holders = Counter(t for _, b in bags for t in b)
    rows = []
    for item_id, text in items:
        scores = []
        for (doc_id, bag), size in zip(bags, sizes, strict=True):
            m = 25 + 75 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms(text) if t in bag)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score)
                 for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:top], 1)]
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(7)
    vocabulary = [f"{a}{b}" for a in "abcdé" for b in "xyzñ7"]
    text = lambda n: " ".join(draw.choices(vocabulary, range(25, 0, -1), k=n))
    texts = [None, "", " ,.", "AX-ay_AX É", "É", "éx éx", text(20_000)] + [text(draw.randrange(1, 40)) for _ in range(150)]
    texts += ["ax by 7 ax"] * 60 + ["by, AX ax\n7"] * 20
    docs = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (None, "ax by 7 ax"), (None, "cz dñ")]
    items = [(1, "ax by"), (2, text(30)), (3, None), (4, ""), (5, "nowhere"), (6, "É éX ax ax ax"), (6, text(5)),
             (7, text(500)), (8, "ax by"), (8, "ax by")]
    make = lambda rows, key: spark.createDataFrame([(*r, "x", 1) for r in rows], f"{key} long, text string, bag string, rank int")
    return docs, items, make(docs, "doc_id").repartition(5), make(items, "item_id")


@pytest.mark.parametrize("top", [1, 10, 300])
def test_ranking(tables, top):
    docs, items, doc_table, item_table = tables
    got = sorted(map(tuple, rank_documents(doc_table, item_table, top).collect()), key=str)
    assert got == sorted(plain_ranking(docs, items, top), key=str)


def test_several_passes_and_small_tables(tables, monkeypatch):
    docs, items, doc_table, item_table = tables
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 700)
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", 90)
    got = sorted(map(tuple, rank_documents(doc_table, item_table).collect()), key=str)
    assert got == sorted(plain_ranking(docs, items, 10), key=str)


def test_empty_tables(tables):
    _, _, docs, items = tables
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
