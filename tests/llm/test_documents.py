"""Operators on documents against plain Python versions, on small made-up texts with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellflow.llm import (
    benchmark_overlap,
    fingerprints,
    licences,
    ngram_join,
    packing,
    personal_data,
    repeated_spans,
    site_lines,
    toxicity,
)

random.seed(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(n):
    return " ".join(random.choices(VOCABULARY, k=n))


BASE = prose(120)
TEXTS = [
    BASE, BASE, BASE.replace(BASE.split()[60], "changed", 1), prose(80) + " " + " ".join(BASE.split()[:50]), None, "",
    " \n ", "one", "one two three", prose(20000), "x" * 50000, "same line\n" + prose(30), "same line\n" + prose(40),
]


@pytest.fixture(scope="module")
def documents(spark):
    # Extra columns carry names that the operators use themselves.
    rows = [(i, t, "site", "x", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, key int").repartition(3)


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert ngram_join.similar_documents(none).count() == 0
    assert repeated_spans.remove_repeated_spans(none).count() == 0
    assert benchmark_overlap.benchmark_overlap(spark, none, items).count() == 0
    assert site_lines.drop_site_boilerplate(none).count() == 0
    assert personal_data.find_personal_data(spark, none).count() == 0
    assert licences.find_licences(none).count() == 0
    assert toxicity.score_toxicity(none, toxicity.train_toxicity(spark, none, labels)).count() == 0


def test_similar_documents(documents):
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(documents).collect()}
    assert found[0] == found[1] == found[2] == (0, 2)
    assert found[3] == (3, 0) and found[7] == (7, 0)
    assert found[4] == found[5] == (4, 1)          # null counts as the empty text
    assert len(found) == len(TEXTS)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 4)
    words = BASE.split()
    texts = [" ".join([*words[:i], f"new{i}", *words[i + 1:]]) for i in range(0, 60, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shingles = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    links = [sum(a is not b and len(a & b) / len(a | b) >= 0.8 for b in shingles) for a in shingles]
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (0, n) for i, n in enumerate(links)} and sum(links)


def test_links_are_counted_once_if_a_block_is_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_WORDS", 200)
    docs = spark.createDataFrame([(i, f"{BASE} {end}") for i, end in enumerate("ab")], "doc_id long, text string")
    # The group takes two blocks, and the hashes of both ids put them into the first.
    assert [r.block for r in docs.select(F.expr("pmod(xxhash64(doc_id), 2)").alias("block")).collect()] == [0, 0]
    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {0: (0, 1), 1: (0, 1)}


def test_repeated_spans(documents):
    words = {i: (t or "").split() for i, t in enumerate(TEXTS)}
    seen = {}
    for i, w in words.items():
        for k in range(len(w) - 34):
            seen.setdefault(tuple(w[k:k + 35]), []).append((i, k))
    gone = {(i, k + j) for places in seen.values() if len(places) > 1 for i, k in places for j in range(35)}
    for row in repeated_spans.remove_repeated_spans(documents).collect():
        kept = [w for k, w in enumerate(words[row.doc_id]) if (row.doc_id, k) not in gone]
        assert (row.n_words, row.n_removed) == (len(words[row.doc_id]), len(words[row.doc_id]) - len(kept))
        assert row.kept_text == " ".join(kept)


def test_missing_and_repeated_ids(spark):
    rows = [(None, BASE), (None, prose(50)), (None, None), (1, BASE), (1, BASE), (2, prose(60)), (2, prose(9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spans = repeated_spans.remove_repeated_spans(docs).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in spans) == [
        (0, 0, 0), (0, 50, 0), (0, 120, 120), (1, 120, 120), (1, 120, 120), (2, 9, 0), (2, 60, 0)]
    similar = ngram_join.similar_documents(docs).collect()
    assert len(similar) == len(rows) and {r.class_id for r in similar if r.doc_id == 1} == {1}
    items = spark.createDataFrame([(None, BASE)], "item_id long, text string")
    hits = benchmark_overlap.benchmark_overlap(spark, docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in hits) == [
        (0, 0, 0), (0, 50, 0), (0, 120, 120), (1, 120, 120), (1, 120, 120), (2, 9, 0), (2, 60, 0)]


def test_one_document_of_each_group_stays(spark):
    other, lone = prose(50), prose(60)
    rows = [(None, BASE), (7, BASE), (3, BASE), (3, BASE), (None, other), (None, other), (5, lone), (5, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, BASE), (None, other), (5, lone), (5, "few words")], key=str)


def test_benchmark_text_is_dropped_without_an_id(spark, scratch):
    spark.createDataFrame([(1, BASE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, BASE, "a"), (None, "clean", "a"), (None, None, "a"), (1, BASE, "a"), (1, "clean", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)


def test_benchmark_overlap(spark, documents):
    items = spark.createDataFrame([(1, " ".join(BASE.split()[5:20]).upper()), (2, "One, two"), (3, None), (4, "...")],
                                  "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in
             benchmark_overlap.benchmark_overlap(spark, documents, items).collect()}
    assert found[0] == found[1] == found[3] == (15, ["1"])
    assert found[8] == (2, ["2"]) and found[7] == (0, []) and found[4] == (0, [])


def test_site_boilerplate(spark):
    rows = [(i, f"Menu\nMenu\npage {i}\n", "a") for i in range(6)] + [(9, "Menu", "b"), (10, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert found[3] == ("page 3\n", 2) and found[9] == ("Menu", 0) and found[10] == (None, 0)


def test_lines_of_small_sites(spark):
    """Each line against the share of its site's pages, counted page by page."""
    draw = random.Random(12)
    rows = [(i, "\n".join(draw.choices(["menu", "note", "", " ", *VOCABULARY], [40, 9, 3, 2, *[0.2] * 400], k=6)), f"site{min(i % 40, i % 7)}")
            for i in range(300)] + [(900, "only\nonly", "lone"), (901, "both\nx", "two"), (902, "both\ny", "two")]
    pages = {}
    for _, text, site in rows:
        pages.setdefault(site, []).append(set(text.split("\n")))
    want = {i: "\n".join(line for line in text.split("\n") if not line.strip(" ") or not (
        2 <= (n := sum(line in page for page in pages[site])) and n > 0.1 * len(pages[site]))) for i, text, site in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(docs).collect()} == want
    assert want[900] == "only\nonly" and want[901] == "x"


def test_a_contained_text_is_never_taken_for_a_stranger(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(40):
        words = [f"v{draw.randrange(10**6)}" for _ in range(600)]
        for n in (5, 6, 8, 12, 40, 150, 600):
            at = draw.randrange(601 - n)
            rows.append((n, " ".join(words[at:at + n]), " ".join(words)))
    mark = fingerprints.fingerprint
    found = spark.createDataFrame(rows, "n int, part string, whole string").select("n", fingerprints.containment(
        mark(F.col("part")), mark(F.col("whole"))).alias("share")).collect()
    assert {r.share for r in found} == {None, 1.0} and all(r.share == 1.0 for r in found if r.n >= 40)


def test_fingerprints(spark, documents):
    mark = fingerprints.fingerprint(F.col("text"))
    marks = {r.doc_id: r.mark for r in documents.select("doc_id", mark.alias("mark")).collect()}
    assert marks[0] == marks[1] and marks[4] == marks[5] == marks[6] == [] and len(marks[7]) == 1
    pairs = spark.createDataFrame([(marks[0], marks[2])], "a array<long>, b array<long>")
    row = pairs.select(fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("a"), F.col("b")),
                       fingerprints.merge(F.col("a"), F.col("b"))).first()
    assert 0.7 < row[0] < 1 and row[1] > 0.8 and row[2] == sorted({*marks[0], *marks[2]})


def test_personal_data(spark):
    # All addresses and numbers are made up for the test; the card number is a published example.
    texts = ["mail a.b@mail.example.com_c@d.ef, +1 (980) 555-6268.", "4111 1111 1111 1111 and 10.0.0.256 10.0.0.25",
             "write to jane (at) mail (dot) org", "é 1.2.3.4", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark, docs).select(
        "doc_id", personal_data.spans_as_text(F.col("standard")).alias("standard"),
        personal_data.spans_as_text(F.col("spans")).alias("spans")).collect()}
    assert found[0].standard == "email:5:25,email:25:32,phone:34:51"
    assert found[1].standard == "card:0:19,ip:35:44"
    assert found[2].standard == "" and found[2].spans == "email:9:33"
    assert found[3].spans == "ip:2:9" and found[4].spans == ""


def test_licences(spark):
    texts = ["Some words here\nReleased under the MIT License.", "We release new songs under the old bridge.", None, "",
             "\n".join(t for t in licences.TEMPLATES["GPL"][:1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.line, r.family) for r in licences.find_licences(docs).collect()) == [
        (0, 1, "MIT"), (4, 0, "GPL")]


def test_licence_paragraphs_and_related_families(spark):
    # Names and years are made up for the test.
    lines = [(text, family) for family, texts in licences.TEMPLATES.items() for text in texts]
    lines += [("Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA"),
              ("Creative Commons Attribution 4.0 International License", "CC-BY"),
              ("Copyright (c) 2021 Example Widgets and Sons Incorporated. All rights reserved.", "all-rights-reserved"),
              ("All rights to the film were sold.", None), (prose(12), None)]
    docs = spark.createDataFrame([(0, "\n".join(text for text, _ in lines)), (1, prose(200))], "doc_id long, text string")
    found = {(r.doc_id, r.line): r.family for r in licences.find_licences(docs).collect()}
    assert found == {(0, i): family for i, (_, family) in enumerate(lines) if family}


def test_toxicity(spark):
    # Insults made up for the test.
    clean = [f"{prose(30)}" for _ in range(60)]
    texts = [*clean, *[f"{prose(12)} you grumblehead {prose(12)}" for _ in range(20)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(80)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(spark, docs, labels)
    new = [f"{prose(10)} grumblehead {prose(10)}", prose(20), None, ""]
    scores = [r.score for r in toxicity.score_toxicity(
        spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and max(scores[1:]) < 0.5


def test_matcher_finds_misspellings():
    matcher = toxicity.build_matcher(["moron", "rat"], ["idio"])
    words = ["moron", "mroon", "morron", "mron", "moran", "marrn", "rat", "rats", "idiotic", "idol", "x" * 99]
    assert matcher.match(words).tolist() == [1, 2, 2, 2, 2, 0, 1, 0, 4, 0, 0]
    # Long words are matched to their end.
    matcher = toxicity.build_matcher(["a" * 40 + "b"], [])
    assert matcher.match(["a" * 40 + "b", "a" * 39 + "cb", "a" * 40 + "bcd", "", "a" * 50_000]).tolist() == [1, 2, 0, 0, 0]
    assert toxicity._context_weight('he said "you ', 'moron" to') < toxicity._context_weight("you ", "moron now")


def test_packing(spark, documents):
    from tokenizers import Tokenizer

    vocabulary = packing.vocabulary_file()
    tokenizer = Tokenizer.from_file(vocabulary.replace(".tiktoken", ".json"))
    texts = [*TEXTS[:9], "a  \n b   c d  ", "<|endoftext|> it's 12,5",
             "x  <|endoftext|><|endoftext|> y <|endoftext"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(spark, docs, vocabulary, length=64).orderBy("sequence_id", "offset").collect()
    pieces, at = {}, 0
    for r in rows:
        assert r.sequence_id * 64 + r.offset == at and len(r.ids) == 4 * r.length and r.offset + r.length <= 64
        at += r.length
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    for i, text in enumerate(texts):
        ids = b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        assert b"".join(x for _, x in sorted(pieces[i])) == ids
