from cellflow.operators import text
from cellflow.plans import text_jobs

from .conftest import as_set, lines_df

DOCS = [("file1.txt", "red fox red"), ("file1.txt", "Fox 42"), ("file2.txt", "red a:b"), ("file2.txt", "Fox 42")]


def test_word_count_and_index(spark):
    lines = lines_df(spark, DOCS)
    assert dict(as_set(text.word_count(lines))) == {"42": 2, "Fox": 2, "a:b": 1, "fox": 1, "red": 3}
    idx = dict(as_set(text.inverted_index(lines)))
    assert idx["red"] == "file1.txt:2;file2.txt:1;"
    assert idx["a:b"] == "file2.txt:1;"
    assert len(as_set(text.term_frequencies(lines))) == 8
    assert len(as_set(text.distinct_lines(lines))) == 3


def test_routes_and_top_words(spark):
    lines = lines_df(spark, DOCS + [("file3.txt", "Éclair 9lives _x")])
    routes = {w: r for r, w, _ in as_set(text.word_count_by_initial(lines))}
    assert routes == {"42": "other", "Fox": "f", "a:b": "a", "fox": "f", "red": "r",
                      "Éclair": "other", "9lives": "other", "_x": "other"}
    top = as_set(text.top_words_per_file(lines, 2))
    assert top[:2] == [("file1.txt", 1, "red", 2), ("file1.txt", 2, "42", 1)]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/doc_lines.parquet")
    one = as_set(text.inverted_index(lines.coalesce(1)))
    seven = as_set(text.inverted_index(lines.repartition(7)))
    assert one == seven


def test_term_frequencies_sum_to_word_count(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/doc_lines.parquet")
    tf = text.term_frequencies(lines).groupBy("word").sum("count")
    assert as_set(tf) == as_set(text.word_count(lines))


def test_approx_vocabulary_within_five_percent(spark, mid_dir):
    lines = spark.read.parquet(f"{mid_dir}/doc_lines.parquet")
    est = dict(as_set(text.approx_distinct_words_per_file(lines)))
    exact = dict(as_set(text.token_rows(lines, keep_file=True).distinct().groupBy("file").count()))
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n


def test_word_count_table_rerun_replaces(spark, scratch):
    lines = lines_df(spark, DOCS)
    t1 = text_jobs.load_word_counts(spark, lines, f"{scratch}/none", f"{scratch}/v1", write_ts=1)
    t2 = text_jobs.load_word_counts(spark, lines, f"{scratch}/v1", f"{scratch}/v2", write_ts=2)
    assert {r["row_key"]: r["value"] for r in t1.collect()} == {r["row_key"]: r["value"] for r in t2.collect()}
    assert ("red", "content", "count", "3", 2) in as_set(t2)


def test_unanswered_texts(spark, scratch):
    rows = [("a", "red fox"), ("a", "Fox\tred"), ("b", "red hen"), ("b", None), (None, "hen owl"), ("c", ""), ("c", "fox")]
    lines_df(spark, rows + rows).write.parquet(f"{scratch}/lines")
    asked = ["red", "Red", "red  red", "fox red", "fox hen", "owl", "hen owl", "red cat", " ", "", None, "Fox fox red", "red", "fox hen"]
    texts = spark.createDataFrame([(t,) for t in asked], "text string")
    missing = text.unanswered(texts, spark.read.parquet(f"{scratch}/lines"))
    # A line without a file answers nothing.
    assert as_set(missing) == [("Red",), ("fox hen",), ("hen owl",), ("owl",), ("red cat",)]
    # The lines are read once, for the words asked for, and not again for each later step.
    assert not [file for file in missing.inputFiles() if f"{scratch}/lines" in file]
