"""The corpus pipeline and its stages on texts, insults and labels made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars int, score string, dropped_lines string, row string"


def prose(draw, n):
    return " ".join(f"w{draw.randrange(500)}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns that the operators use as well, labels, and one benchmark item."""
    draw, out = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    item = prose(draw, 15)
    texts = [f"Menu of the site\n{prose(draw, 60)}" for _ in range(60)]
    texts += [f"{prose(draw, 20)} you grumblehead {prose(draw, 20)}" for _ in range(30)]
    texts += [texts[0], texts[1].replace("w1 ", "w2 ", 1), f"{prose(draw, 30)} {item} {prose(draw, 5)}", None, "", texts[2] + " end"]
    rows = [(i, t, "a" if i < 60 else None, len(t or ""), "kept", "as", "it is") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(out + "/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 90)) for i in range(0, 90)], "doc_id long, toxic int").write.parquet(out + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(out + "/benchmark.parquet")
    return out


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert {(r.score, r.dropped_lines, r.row) for r in kept[name].values()} == {("kept", "as", "it is")}
    clean = set(range(60))
    assert set(kept["toxicity"]) == clean | set(range(90, 96))
    assert "Menu" not in kept["line_dedup"][5].text and kept["line_dedup"][5].n_chars == len(kept["line_dedup"][5].text)
    assert set(kept["near_duplicates"]) >= clean - {0, 1, 2} and len(kept["near_duplicates"]) == 62
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {92}


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} >= set(range(3, 60)) and not {r.doc_id for r in packed} & set(range(60, 90))


def test_empty_tables(spark, folder, scratch):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
