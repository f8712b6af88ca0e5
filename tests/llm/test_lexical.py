"""Ranked search on made-up texts, against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from gridwell.llm import lexical

DOCS, ITEMS = "doc_id long, text string, query string, score int, version int", "item_id string, text string, rank int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs, items, top):
    counts = [terms(t) for _, t in docs]
    n_docs, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    rows = []
    for item, text in set(items):
        scores = []
        for (doc_id, _), found in zip(docs, counts, strict=True):
            length = 25 + 75 * found.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
            score = sum(k * weight(t) * (10**9 * found[t] // (1000 * found[t] + 8 * length)) for t, k in terms(text).items() if t in found)
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        rows += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:top], 1)]
    return rows


def texts():
    random = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(400)]
    share = 1 / np.arange(1, 401)
    found = [" ".join(random.choice(vocabulary, n, p=share / share.sum())) for n in random.integers(1, 300, 150)]
    found += [found[3], found[3], "W7-w8_W9/É9é", "w7 " * 5000, " ".join(vocabulary * 30), None, "", " .,; ", "ǅ x²"]
    return list(enumerate(found)) + [(3, found[3]), (None, found[9])]


@pytest.mark.parametrize("queries", [lexical.QUERIES, 3])
def test_search_equals_scoring_everything(spark, monkeypatch, queries):
    monkeypatch.setattr(lexical, "QUERIES", queries)
    rows = texts()
    items = [(f"i{i}", rows[i][1][:200]) for i in range(0, 40, 4)]
    items += [("i0", items[0][1]), ("none", None), ("", ""), ("absent", "zzz"), ("e", "É9É é9é w399"), ("long", rows[154][1]), (None, "w5 w5 w70")]
    docs = spark.createDataFrame([(i, t, "q", 1, 2) for i, t in rows], DOCS)
    found = lexical.search(docs, spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS), top=7).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows, items, 7), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert lexical.search(docs, items).count() == 0
    assert lexical.search(docs, spark.createDataFrame([("a", "b", 1)], ITEMS)).count() == 0
    assert lexical.search(spark.createDataFrame([(1, "b", "", 1, 1)], DOCS), items).count() == 0


def test_terms_across_pieces(monkeypatch):
    text = "Alpha-beta gamma1 " * 20 + "x" * 100
    whole = lexical.count_terms(text)
    monkeypatch.setattr(lexical, "_PIECE", 16)
    assert lexical.count_terms(text) == whole == {b"alpha": 20, b"beta": 20, b"gamma1": 20, b"x" * 100: 1}
