"""Periodic runs against a plain search of every start and period."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterwise.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words):
    """Runs by definition: each maximal stretch of each period, if no smaller period fits it."""
    n, found = len(words), set()
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and end > start:
                part = words[start:end + period]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.add((start, period, length))
            start = end + 1
    return [(s, length, p) for s, p, length in sorted(found)]


def fast_runs(words):
    return [(s, e - s, p) for s, e, p in find_runs(np.array(words, np.int64)).tolist()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 7)), max_size=6))
def test_runs_equal_plain_search(parts):
    words = [w for unit, times in parts for w in unit * times]
    assert fast_runs(words) == plain_runs(words)


@pytest.mark.parametrize("period", [1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 100, 129])
@pytest.mark.parametrize("letters", [2, 50])
def test_shortest_run_of_each_period(period, letters):
    draw = random.Random(period * letters)
    for _ in range(20):
        unit = [draw.randrange(letters) for _ in range(period)]
        around = [[draw.randrange(letters) for _ in range(draw.randrange(20))] for _ in range(2)]
        words = around[0] + unit * 4 + unit[:draw.randrange(3)] + around[1]
        assert fast_runs(words) == plain_runs(words)


def test_documents(spark):
    line = "to be or not to be that is the question whether".split()
    texts = {1: None, 2: "", 3: " \n", 4: "a a a a a a", 5: "a a a a a", 6: "x " + "é b\n" * 4 + "c", 7: "A a " * 9,
             8: " ".join(["pre", *line * 5, "post"]), 9: " ".join(line * 3), 10: "  " * 7,
             11: " ".join(f"w{i % 7001}" for i in range(40_000)), 12: "a a a a a a b a a a a a a"}
    rows = [(i, t, "x", "y") for i, t in [*texts.items(), (8, texts[8]), (None, texts[4])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, strongest string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert collapse_runs(docs).count() == len(rows)
    report = {r.doc_id: r for r in run_report(docs).collect()}
    for doc_id, text in [*texts.items(), (None, texts[4])]:
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words) if doc_id != 11 else [(0, 40_000, 7001)]
        assert [tuple(r) for r in got[doc_id].runs] == runs
        dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert got[doc_id].collapsed_text == left
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None,) * 3
        listed = "".join(f"{s},{length},{p}\n" for s, length, p in runs)
        assert tuple(report[doc_id]) == (
            doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert collapse_runs(docs.limit(0)).count() == 0
