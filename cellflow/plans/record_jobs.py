"""Jobs over positional record lines: ``name score`` files, number files and ``caller callee``
call logs. Lines that do not parse are stored beside the output, with a count of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import grouping, records
from cellflow.session import read_table, scratch_path, stored
from cellflow.sources import text_sinks
from cellflow.sources.lines import load_lines
from cellflow.sources.text_sinks import write_count

RANGE_SORT_BUCKETS = 4
RANGE_SORT_MAX = 65223


def _lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select("file", "line")


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Rows laid out so that the files written, one after another, hold them in order."""
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected lines, with their file, to ``path`` and their number to ``<path>-count``."""
    rejected.select("file", "line").write.parquet(path)
    write_count(rejected.sparkSession, path)


# --- scores -----------------------------------------------------------------------------------

def score_average_job(spark: SparkSession, inputs: str | Sequence[str], output: str, fmt: str = "text") -> DataFrame:
    """Per-name truncated mean of ``name score`` records, written as ``name<TAB>average``;
    rejected lines go to ``<output>-rejected``."""
    good, bad = records.parse_scores(load_lines(spark, inputs, fmt))
    return _score_average(spark, good, bad, output)


def _score_average(spark, good, bad, output):
    quarantine(bad, output + "-rejected")
    avg = grouping.group_average(good, "name", "score")
    text_sinks.write_kv_text(avg, output, "name", "average")
    back = text_sinks.read_text(spark, output)
    return back.select(F.regexp_extract("line", r"(?s)^(.*)\t([^\t]*)$", 1).alias("name"),
                       F.regexp_extract("line", r"(?s)^(.*)\t([^\t]*)$", 2).cast("bigint").alias("average"))


def run_score_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, the integer mean of its scores (truncated toward zero), written as ``name<TAB>average``
    text."""
    good, bad = records.parse_scores(_lines(spark, data_dir, "score_lines"))
    return _score_average(spark, good, bad, scratch_path(spark, "score-average"))


def run_score_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``name score`` lines into typed records; lines that do not parse are quarantined."""
    out = scratch_path(spark, "score-records")
    good, bad = records.parse_scores(_lines(spark, data_dir, "score_lines"))
    quarantine(bad, out + "-rejected")
    good.write.parquet(out)
    return spark.read.schema("file string, name string, score int").parquet(out)


def _score_pairs(spark, data_dir, out):
    pairs, bad = records.parse_score_pairs(_lines(spark, data_dir, "score_lines"))
    quarantine(bad, out + "-rejected")
    return pairs


def run_scores_sorted_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scores of each name in ascending numeric order, from lines holding one or more name-score pairs."""
    pairs = _score_pairs(spark, data_dir, scratch_path(spark, "scores-sorted"))
    return grouping.sort_within_key(pairs, "name", "score")


def scores_sorted_by_name_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                              fmt: str = "text") -> DataFrame:
    """Every score as a ``name<TAB>score`` line, by name and then by number; rejected lines go to ``<output>-rejected``."""
    pairs, bad = records.parse_score_pairs(load_lines(spark, inputs, fmt))
    quarantine(bad, output + "-rejected")
    scores = grouping.sort_within_key(pairs, "name", "score")
    text_sinks.write_kv_text(_in_order(scores, "name", "position"), output, "name", "score")
    return scores


def run_approx_score_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median score per name over all name-score pairs, with a bounded rank error."""
    pairs, _ = records.parse_score_pairs(_lines(spark, data_dir, "score_lines"))
    return grouping.approx_median(pairs, "name", "score")


# --- numbers ----------------------------------------------------------------------------------

def numeric_sort_job(spark: SparkSession, inputs: str | Sequence[str], output: str, fmt: str = "text") -> DataFrame:
    values, bad = records.parse_numbers(load_lines(spark, inputs, fmt))
    quarantine(bad, output + "-rejected")
    ranked = grouping.global_rank(values, "value")
    ranked.write.parquet(output)
    return spark.read.schema("rank bigint, value bigint").parquet(output)


def run_numeric_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integers of the number files sorted ascending and numbered 1 to n without a single-task sort."""
    out = scratch_path(spark, "numeric-sort")
    values, bad = records.parse_numbers(_lines(spark, data_dir, "number_lines"))
    quarantine(bad, out + "-rejected")
    return grouping.global_rank(values, "value")


def run_range_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total-order sort over four equal-width value ranges, numbered within each range."""
    values, _ = records.parse_numbers(_lines(spark, data_dir, "number_lines"))
    return grouping.range_rank(values, "value", RANGE_SORT_BUCKETS, RANGE_SORT_MAX)


# --- calls ------------------------------------------------------------------------------------

def call_reverse_index_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                           fmt: str = "text") -> DataFrame:
    """For each callee its callers (each followed by ``|``), as ``callee<TAB>callers`` lines.
    Skipped lines go to ``<output>-skipped`` and their number to ``<output>-skipped-count``."""
    return _call_reverse_index(spark, load_lines(spark, inputs, fmt), output)


def _call_reverse_index(spark, lines, output):
    calls, skipped = records.parse_calls(lines)
    index = grouping.reverse_lists(calls, "caller", "callee", "callers")
    index.write.parquet(output + "-rows")
    stored = spark.read.parquet(output + "-rows")
    text_sinks.write_kv_text(stored, output, "callee", "callers")
    quarantine(skipped, output + "-skipped")
    return stored.select("callee", "callers")


def run_call_reverse_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each called number, its callers from ``caller callee`` lines; skipped lines are counted."""
    return _call_reverse_index(spark, _lines(spark, data_dir, "call_lines"), scratch_path(spark, "call-index"))


def split_calls_by_caller_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                              fmt: str = "text") -> DataFrame:
    """Each call line, unchanged, in the folder of ``output`` named by its first field."""
    text_sinks.split_by_field(load_lines(spark, inputs, fmt), output, 0, " ")
    return text_sinks.read_routed(spark, output)


def run_split_calls_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each call line unchanged into the output folder named by its first field, then read them back."""
    out = scratch_path(spark, "calls-by-caller")
    lines = _lines(spark, data_dir, "call_lines")
    text_sinks.split_by_field(lines, out, 0, " ")
    back = text_sinks.read_routed(spark, out)
    return back.select(F.coalesce("route", F.lit("")).alias("route"), "line")


def run_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group call lines by caller and order each group's lines by callee as text, stored group by group."""
    calls, _ = records.parse_calls(_lines(spark, data_dir, "call_lines"))
    ordered = grouping.secondary_sort(calls, "caller", "callee", "line")
    out = scratch_path(spark, "secondary-sort")
    # Each group's lines are written together and in position order.
    (ordered.repartitionByRange("caller", "position").sortWithinPartitions("caller", "position")
     .write.parquet(out))
    return spark.read.schema("caller string, position bigint, line string").parquet(out) \
        .select(F.col("caller").alias("group"), "position", "line")


def call_report_job(spark: SparkSession, inputs: str | Sequence[str], output: str, fmt: str = "text") -> DataFrame:
    """A printable report of all calls: a line of hyphens before each caller's lines, ordered by callee.
    Skipped lines go to ``<output>-skipped``."""
    calls, skipped = records.parse_calls(load_lines(spark, inputs, fmt))
    quarantine(skipped, output + "-skipped")
    return _call_report(calls, output)


def _call_report(calls: DataFrame, output: str) -> DataFrame:
    report = stored(grouping.with_headers(grouping.secondary_sort(calls, "caller", "callee"), "caller"), "call-report")
    text_sinks.write_lines(_in_order(report, "caller", "position"), output)
    return report


def run_call_report_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A report of all calls, written as text: a line of hyphens before each caller's lines, ordered by callee."""
    calls, _ = records.parse_calls(_lines(spark, data_dir, "call_lines"))
    return _call_report(calls, scratch_path(spark, "call-report-text"))
