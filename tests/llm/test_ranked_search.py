"""Ranked search against scoring every pair, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from cellflow.llm import ranked_search as search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item long, score string", "item_id long, text string, rank int"


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    texts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in texts), sum(sum(c.values()) for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in texts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            scored += [(-score, i)] * (score > 0)
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def made(spark, docs, items):
    return (spark.createDataFrame([(i, t, 1, "x") for i, t in docs], DOCS).repartition(3),
            spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Öl", "été", "X9"]
    rare = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, rare, k=draw.choice([0, 1, 5, 40, 300])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1] + " zebra W250 w250") for i in range(60)]       # ties beyond the last rank
    docs += [(2000, None), (2001, ", ."), (2002, "été-ÖL w1\x0bw2"), (2003, "long " * 50000), (None, "w1 w2"), docs[5]]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(40)]
    return docs, items + [(50, None), (51, ""), (52, "zebra zebra w250"), (53, "absent"), (54, "LONG été"), (3, "w299 w3")]


def test_every_pair_scored(spark, texts):
    docs, items = texts
    got = sorted(map(tuple, search.ranked_search(*made(spark, docs, items), k=6).collect()))
    assert got == brute_force(docs, items, 6)


def test_blocks_of_items_change_nothing(spark, texts, monkeypatch):
    docs, items = texts
    monkeypatch.setattr(search, "BLOCK_ITEMS", 17)
    monkeypatch.setattr(search, "BLOCK_TERMS", 150)
    got = sorted(map(tuple, search.ranked_search(*made(spark, docs[:300], items), k=20).collect()))
    assert got == brute_force(docs[:300], items, 20)


def test_whole_batches_are_left_out(texts, monkeypatch):
    """Documents without the item's words are never scored one by one."""
    scored = []
    keep = search._Search._keep
    monkeypatch.setattr(search._Search, "_keep", lambda self, i, s, ids: (scored.extend(ids), keep(self, i, s, ids)))
    items = search.Items(search.np.arange(4), [(search.np.array([0]), search.np.array([1]))])
    found = search._Search(items, float, 2)
    ids = search.np.arange(2048)
    found.add(ids, search.np.arange(2049), ids % 4, 1 + ids)
    assert found.ids[0].tolist() == [2044, 2040] and len(scored) <= 2048 // 4 + 2 * search.LEAF


def test_empty_tables(spark):
    docs, items = made(spark, [(1, "a b")], [(1, "a")])
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert [tuple(r)[:3] for r in search.ranked_search(docs, items).collect()] == [(1, 1, 1)]
