"""Jobs over document line files: word counts, term frequencies, the inverted index, distinct
lines, routed word counts, top tokens per file, vocabulary sizes and word counts loaded into a
cell table."""

from __future__ import annotations

import time

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import cells as cellops
from cellflow.operators import text
from cellflow.session import read_table, scratch_path, stored
from cellflow.sources import text_sinks
from cellflow.sources.cell_tables import cell_table_exists, read_cells, write_cells
from cellflow.sources.lines import load_lines


def _doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "doc_lines").select("file", "line")


def _read_tab_pairs(spark: SparkSession, path: str, key: str, value: str, value_type: str) -> DataFrame:
    """Read ``key<TAB>value`` lines back; the key is everything before the last tab."""
    lines = text_sinks.read_text(spark, path)
    m = F.regexp_extract
    return lines.select(m("line", r"(?s)^(.*)\t([^\t]*)$", 1).alias(key),
                        m("line", r"(?s)^(.*)\t([^\t]*)$", 2).cast(value_type).alias(value))


# --- word count -------------------------------------------------------------------------------

def word_count_job(spark: SparkSession, inputs: str | Sequence[str], output: str, fmt: str = "text",
                   mode: str = "errorifexists") -> DataFrame:
    """Count tokens of the input line files and write ``word<TAB>count`` lines to ``output``."""
    counts = text.word_count(load_lines(spark, inputs, fmt))
    text_sinks.write_kv_text(counts, output, "word", "count", mode=mode)
    return _read_tab_pairs(spark, output, "word", "count", "bigint")


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every whitespace-separated token of the document lines and write ``word<TAB>count`` text."""
    out = scratch_path(spark, "word-count")
    counts = text.word_count(_doc_lines(spark, data_dir))
    text_sinks.write_kv_text(counts, out, "word", "count")
    return _read_tab_pairs(spark, out, "word", "count", "bigint")


def run_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token in each file, the first stage of the inverted index."""
    return text.term_frequencies(_doc_lines(spark, data_dir))


# --- inverted index ---------------------------------------------------------------------------

def inverted_index_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                       fmt: str = "text") -> DataFrame:
    """Build the inverted index and write ``word<TAB>postings``, replacing old output."""
    index = text.inverted_index(load_lines(spark, inputs, fmt))
    text_sinks.write_kv_text(index, output, "word", "postings", mode="overwrite")
    return _read_tab_pairs(spark, output, "word", "postings", "string")


def run_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token, the files holding it with per-file counts as one postings string, written as text."""
    out = scratch_path(spark, "inverted-index")
    index = text.inverted_index(_doc_lines(spark, data_dir))
    text_sinks.write_kv_text(index, out, "word", "postings", mode="overwrite")
    return _read_tab_pairs(spark, out, "word", "postings", "string")


# --- distinct lines ---------------------------------------------------------------------------

def distinct_lines_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                       fmt: str = "text") -> DataFrame:
    """Write the distinct lines of all inputs as a text folder."""
    distinct = text.distinct_lines(load_lines(spark, inputs, fmt))
    text_sinks.write_lines(distinct, output)
    return distinct


def run_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The union of all document files with exact duplicate lines removed, written as text."""
    out = scratch_path(spark, "distinct-lines")
    distinct = text.distinct_lines(_doc_lines(spark, data_dir))
    # Lines may contain CR or other line breaks, so the text output is not read back: the
    # result is the DataFrame that was written, stored once as Parquet beside it.
    distinct.write.parquet(out + "-table")
    lines = spark.read.parquet(out + "-table")
    text_sinks.write_lines(lines, out)
    return lines


# --- routed word counts -----------------------------------------------------------------------

def word_count_by_initial_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                              fmt: str = "text") -> DataFrame:
    """``word,count`` lines in one folder of ``output`` per lower-cased initial letter, other initials shared."""
    return _word_count_by_initial(spark, load_lines(spark, inputs, fmt), output)


def run_word_count_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts routed into one output folder per lower-cased initial letter, other initials shared."""
    return _word_count_by_initial(spark, _doc_lines(spark, data_dir), scratch_path(spark, "word-count-by-initial"))


def _word_count_by_initial(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    routed = stored(text.word_count_by_initial(lines), "counts-by-initial")
    text_sinks.write_routed(routed, out, "route",
                            F.concat(F.col("word"), F.lit(","), F.col("count").cast("string")))
    back = text_sinks.read_routed(spark, out)
    return back.select("route",
                       F.regexp_extract("line", r"(?s)^(.*),([0-9]+)$", 1).alias("word"),
                       F.regexp_extract("line", r"(?s)^(.*),([0-9]+)$", 2).cast("bigint").alias("count"))


# --- per-file reports -------------------------------------------------------------------------

def run_top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent tokens of each file, ties broken by token."""
    return text.top_words_per_file(_doc_lines(spark, data_dir), 10)


def run_tf_idf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How characteristic each token is of each file, for ranking files that match a search."""
    return text.tf_idf(_doc_lines(spark, data_dir))


def run_approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct tokens per file (HyperLogLog++)."""
    return text.approx_distinct_words_per_file(_doc_lines(spark, data_dir))


# --- word counts into a cell table ------------------------------------------------------------

def word_count_to_table(lines: DataFrame, write_ts: int) -> DataFrame:
    """Word counts as cells ``(word, 'content', 'count', count, write_ts)``."""
    wc = text.word_count(lines)
    return wc.select(F.col("word").alias("row_key"), F.lit("content").alias("family"),
                     F.lit("count").alias("qualifier"), F.col("count").cast("string").alias("value"),
                     F.lit(write_ts).cast("bigint").alias("ts"))


def load_word_counts(spark: SparkSession, lines: DataFrame, table: str, new_table: str,
                     write_ts: int | None = None) -> DataFrame:
    """Upsert word-count cells into the stored cell table at ``table`` (may not exist yet),
    writing the merged table to ``new_table``. A rerun replaces counts, never adds to them."""
    ts = int(time.time() * 1000) if write_ts is None else write_ts
    fresh = word_count_to_table(lines, ts)
    base = read_cells(spark, table) if cell_table_exists(spark, table) else None
    merged = fresh if base is None else cellops.put_cells(base, fresh)
    write_cells(merged, new_table)
    return read_cells(spark, new_table)


def word_count_table_job(spark: SparkSession, inputs: str | Sequence[str], output: str, fmt: str = "text") -> DataFrame:
    """Word counts as a new cell table in ``output``, one row per word."""
    # The range partitioning reads its input twice, so the counts are stored first.
    counts = stored(word_count_to_table(load_lines(spark, inputs, fmt), int(time.time() * 1000)), "word-cells")
    write_cells(counts, output)
    return read_cells(spark, output)


def run_word_count_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load word counts into a cell table, one row per word, replacing the counts of an earlier run."""
    table = scratch_path(spark, "word-table")
    return load_word_counts(spark, _doc_lines(spark, data_dir), table, table + "-v1")


def run_unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What users searched for without any document file that holds all its words, how often, and how many users."""
    actions = read_table(spark, data_dir, "user_actions").where(F.col("action").startswith("search ")).distinct()
    searches = actions.select(F.expr("substring(action, 8)").alias("text"), "user_id").groupBy("text").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    missing = text.unanswered(searches, _doc_lines(spark, data_dir))
    return searches.join(missing, "text", "left_semi").withColumnRenamed("text", "search")
