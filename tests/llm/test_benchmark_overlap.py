"""Benchmark passages in documents against comparing every window, on made-up texts."""

import random
import re

from cellflow.llm.benchmark_overlap import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows(text):
    own = words(text)
    n = min(10, len(own))
    return {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()


def test_every_window(spark):
    draw = random.Random(7)
    vocabulary = ["of", "the", "é", "Straße", "A1"] + [f"w{i}" for i in range(60)]
    common = "a phrase of five words"                       # in every item and most documents
    items = [(i, f"{' '.join(draw.choices(vocabulary, k=draw.randrange(1, 40)))} {common} {' '.join(draw.choices(vocabulary, k=9))}") for i in range(150)]
    items += [(200, "The, the"), (201, "w1"), (202, None), (203, "?"), (204, items[3][1].upper()), (None, "w2 w3 w4 w5")]
    docs = []
    for i in range(250):
        text = draw.choices(vocabulary, k=draw.randrange(0, 80)) + [common]
        if i % 3 == 0:
            source = draw.choice(items[:150])[1].split()
            at = draw.randrange(len(source))
            text += source[at:at + draw.randrange(5, 30)] + draw.choices(vocabulary, k=3)
        docs.append((i, draw.choice([" ", ", ", "\n"]).join(text)))
    docs += [(900, None), (901, ""), (7, docs[0][1]), (7, docs[3][1])]
    want = []
    for doc, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            for window in windows(passage):
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add("" if item is None else str(item))
        want.append((doc, len(own), len(hit), sorted(found)))
    got = benchmark_overlap(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
