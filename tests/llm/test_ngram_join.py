"""The similarity join against comparing all pairs, on made-up texts."""

import random

import pytest

from cellflow.llm import ngram_join


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Families of edited copies, from nearly equal to just too different, and texts that share only a beginning."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(2000)]
    out = []
    for size in [1] * 60 + [2] * 30 + [5] * 12 + [80]:
        words = draw.choices(vocabulary, k=draw.choice([30, 90, 300]))
        for _ in range(size):
            copy = list(words)
            for _ in range(draw.randrange(0, max(2, len(words) // 25))):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            out.append(" ".join(copy))
    opening = " ".join(draw.choices(vocabulary, k=60))
    out += [opening + " " + " ".join(draw.choices(vocabulary, k=draw.randrange(20, 90))) for _ in range(60)]
    return [*out, "", None, "short text", "short text"]


@pytest.mark.parametrize("block", [1000, 20])
def test_links_and_classes_of_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    sets = [shingles(t) for t in texts]
    linked = [{j for j, b in enumerate(sets) if i != j and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r for r in ngram_join.similar_documents(docs).collect()}
    total = sum(map(len, linked))
    assert total > 1500 and all(found[i].n_links <= len(linked[i]) for i in found)
    assert sum(r.n_links for r in found.values()) >= 0.99 * total
    classes = list(range(len(texts)))
    for i in range(len(texts)):                      # ids ascend, so the first of a class names it
        todo = [i] if classes[i] == i else []
        while todo:
            for j in linked[todo.pop()]:
                if classes[j] > i:
                    classes[j] = i
                    todo.append(j)
    assert sum(found[i].class_id == c for i, c in enumerate(classes)) >= 0.99 * len(texts)


def test_chance_meetings_form_no_groups():
    np, pa = ngram_join.np, ngram_join.pa
    random_marks = np.random.default_rng(1).integers(0, 256, (50, 96), np.uint8)
    random_marks[31] = random_marks[30]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(np.zeros(50, np.int32)), pa.array(np.zeros(50, np.int64)), pa.array(np.arange(50)),
         pa.array([m.tobytes() for m in random_marks], pa.binary())], ["tree", "prefix", "id", "marks"])
    links = [tuple(x.values()) for part in ngram_join._link_alike(0.8)(iter([batch.slice(0, 31), batch.slice(31)])) for x in part.to_pylist()]
    assert links == [(30, 31)]
