"""Toxicity scores from a lexicon that also matches misspelled terms, and from their surroundings.

Terms and word stems that mark toxic texts are learned from labelled documents. A trie of them,
intersected with the automaton of all words one edit away, becomes one table of states, through which
each distinct word of a batch is run. A match counts less where the words around it show a quotation.
A logistic regression on how many matches a text has, and how densely, gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.words import ALPHANUMERIC, split_words, text_slices
from cellflow.session import read_table, scratch_path

THRESHOLD = 0.7
#: Labelled documents that the model is fitted on, at most.
LABELLED_DOCUMENTS = 8000
#: A term must occur in this many toxic training texts and in this share of them, and be
#: exp(LEAST_LOG_ODDS) times as frequent there as in the others.
LEAST_TEXTS, LEAST_SHARE, LEAST_LOG_ODDS = 3, 0.01, 3.0
STEM_LENGTHS = (4, 5, 6, 7)
#: Shorter terms match exactly only.
LEAST_FUZZY_LENGTH = 5

CONTEXT_WORDS = 6
QUOTED_WEIGHT = 0.3
_REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quot\w+|the (?:word|term|phrase))\b", re.I)
_QUOTES = re.compile(r'["“”„«»]')

EXACT, FUZZY, STEM = 1, 2, 4
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass
class Matcher:
    """A table of states over classes of characters; ``found`` has the kinds of match per end state."""

    classes: np.ndarray
    steps: np.ndarray
    found: np.ndarray

    def match(self, words: list[str]) -> np.ndarray:
        """The kinds of match of each word. Words of similar length are walked together."""
        found, sizes = np.zeros(len(words), np.int8), np.array([len(w).bit_length() for w in words], np.int64)
        for size in np.unique(sizes[sizes > 0]):
            at = np.flatnonzero(sizes == size)
            letters = np.array([words[i] for i in at], "U").view(np.uint32).reshape(len(at), -1)
            state = np.zeros(len(at), np.int32)
            for column in letters.T:
                inside = column > 0
                state[inside] = self.steps[state[inside], self.classes[column[inside]]]
            found[at] = self.found[state]
        return found


def build_matcher(terms: list[str], stems: list[str]) -> Matcher:
    """Intersect the trie of terms and stems with the automaton of words at most one edit away.

    An edit inserts, drops, replaces or swaps letters. Stems must match exactly and may be followed by
    anything.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    whole_stems = set()
    for word, is_stem in [*((t, False) for t in terms), *((s, True) for s in stems)]:
        node = 0
        for letter in word:
            node = children[node].setdefault(letter, len(children))
            if node == len(children):
                children.append({})
        if is_stem:
            whole_stems.add(node)
        else:
            ends[node] = len(word)

    def close(places: set[tuple]) -> frozenset:
        """Add the places reached by dropping a letter of a term; exact places cover inexact ones."""
        for node, edits, _ in list(places):
            if edits == 0:
                places.update((child, 1, "") for child in children[node].values())
            if edits == 0 and node in whole_stems:
                places.add((-1, 0, ""))
        return frozenset(p for p in places if p[1] != 1 or (p[0], 0, "") not in places)

    def step(places: frozenset, letter: str) -> frozenset:
        after: set[tuple] = set()
        for node, edits, awaited in places:
            if node == -1:
                after.add((-1, 0, ""))
            elif edits == 2:                          # the first letter of a swapped pair is still to come
                if letter == awaited:
                    after.add((node, 1, ""))
            else:
                if letter in children[node]:
                    after.add((children[node][letter], edits, ""))
                if edits == 0:
                    after.add((node, 1, ""))
                    for other, child in children[node].items():
                        after.add((child, 1, ""))
                        if letter in children[child]:
                            after.add((children[child][letter], 2, other))
        return close(after)

    letters = sorted({c for word in (*terms, *stems) for c in word})
    start = close({(0, 0, "")})
    number, queue, steps = {start: 0}, [start], []
    for places in queue:                              # the queue grows as new states are found
        row = []
        for letter in ("", *letters):
            reached = step(places, letter)
            if reached not in number:
                number[reached] = len(queue)
                queue.append(reached)
            row.append(number[reached])
        steps.append(row)
    found = [sum({EXACT for n, e, _ in places if e == 0 and n in ends}
                 | {FUZZY for n, e, _ in places if e == 1 and ends.get(n, 0) >= LEAST_FUZZY_LENGTH}
                 | {STEM for n, _, _ in places if n == -1}) for places in queue]
    classes = np.zeros(0x110000, np.int16)
    classes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    return Matcher(classes, np.array(steps, np.int32), np.array(found, np.int8))


def _context_weight(before: str, after: str) -> float:
    """1 for plain use, less if the term stands between quotation marks or is reported speech."""
    opened = len(_QUOTES.findall(before)) % 2 == 1 and _QUOTES.search(after)
    return QUOTED_WEIGHT if opened or _REPORTING.search(before) else 1.0


def text_features(texts: pa.Array, matcher: Matcher) -> np.ndarray:
    """Per text, for exact, misspelled and stem matches: their weighted number and their density."""
    words = split_words(texts, ALPHANUMERIC)
    strength = np.zeros((len(texts), 3))
    total = len(words.hashes)
    if total:
        _, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        limits = np.append(words.starts, len(words.data))
        raw = words.data.tobytes()
        spelled = []
        for at in sample:
            word = re.match(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", raw[limits[at]:limits[at + 1]])[0]
            spelled.append(word.decode().lower())
        kinds = matcher.match(spelled)[which]
        text_of = words.text_of()
        for i in np.flatnonzero(kinds):
            low = max(i - CONTEXT_WORDS, words.first[text_of[i]])
            high = min(i + CONTEXT_WORDS, words.first[text_of[i] + 1] - 1)
            weight = _context_weight(raw[limits[low]:limits[i]].decode("utf-8", "ignore"),
                                     raw[limits[i]:limits[high]].decode("utf-8", "ignore"))
            kind = 0 if kinds[i] & EXACT else 2 if kinds[i] & STEM else 1
            strength[text_of[i], kind] += weight
    density = 1000 * strength / np.maximum(words.counts(), 20)[:, None]
    return np.log1p(np.hstack([strength, density]))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's method."""
    x = np.hstack([np.ones((len(x), 1)), x])
    ridge = np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge
        weights -= np.linalg.solve(curve, x.T @ (p - y) + ridge @ weights)
    return weights


@dataclass
class ToxicityModel:
    terms: list[str]
    stems: list[str]
    weights: np.ndarray


def choose_terms(counts: list[tuple[str, bool, int, int]], toxic: int, other: int) -> tuple[list[str], list[str]]:
    """Terms and stems that mark toxic texts.

    ``counts`` has each word or stem, whether it is a stem, and the toxic and other texts that have it.
    The shortest stem of several is taken, and words that are just one of many forms of a stem are left
    to it.
    """
    strong = {(w, stem): n for w, stem, n, m in counts if n >= max(LEAST_TEXTS, LEAST_SHARE * toxic)
              and np.log((n + 0.5) / (toxic + 1) * (other + 1) / (m + 0.5)) >= LEAST_LOG_ODDS}
    stems: list[str] = []
    for word, _ in sorted((k for k in strong if k[1]), key=lambda k: (len(k[0]), k[0])):
        if not any(word.startswith(s) for s in stems):
            stems.append(word)
    size = {s: strong[s, True] for s in stems}
    terms = [w for (w, stem), n in strong.items() if not stem
             and all(2 * n >= size[s] for s in stems if w.startswith(s))]
    return sorted(terms), stems


def train_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame,
                   most: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learn terms and weights from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most ``most`` labelled documents are used, chosen by a hash of their ids. Null labels are left
    out. Without toxic examples the model scores every text as not toxic.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(most))
    path = scratch_path(spark, "labelled")
    (documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
     .join(F.broadcast(chosen), "doc_id").select("text", "toxic").write.parquet(path))
    known = spark.read.parquet(path)

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    # A stem is written with a star, which no word has.
    forms = known.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat(
        "words", *[_stems(n) for n in STEM_LENGTHS]))).alias("form"))
    counts = (forms.groupBy("form").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("m"))
              .where(F.col("n") >= LEAST_TEXTS).where(F.col("n") > F.col("m"))
              .select(F.rtrim("form", F.lit("*")), F.endswith("form", F.lit("*")), "n", "m"))
    toxic, total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    terms, stems = choose_terms([tuple(r) for r in counts.collect()], toxic, total - toxic)
    matcher = build_matcher(terms, stems)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = text_features(batch.column("text"), matcher)
            yield pa.RecordBatch.from_arrays([pa.array(list(x)), batch.column("toxic")], ["x", "toxic"])

    rows = known.mapInArrow(features, "x array<double>, toxic int").collect()
    if not toxic:
        return ToxicityModel(terms, stems, np.array([-5.0] + [0.0] * 6))
    return ToxicityModel(terms, stems, fit_logistic(np.array([r.x for r in rows]), np.array([r.toxic for r in rows])))


def _stems(n: int) -> Column:
    longer = F.filter("words", lambda w: F.length(w) > n)
    return F.transform(longer, lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))


def score_toxicity(documents: DataFrame, model: ToxicityModel, into: str = "score") -> DataFrame:
    """All columns of ``documents`` and ``into``, the probability that the ``text`` is toxic.

    A null text counts as empty. An input column named ``into`` is replaced.
    """
    terms, stems, weights = model.terms, model.stems, model.weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = build_matcher(terms, stems)
        for batch in text_slices(batches):
            x = text_features(batch.column("text"), matcher)
            p = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, into])

    documents = documents.drop(into)
    return documents.mapInArrow(score, documents.withColumn(into, F.lit(0.0)).schema)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, chosen by their ids, is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out third."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(spark, documents, read_table(spark, data_dir, "labels").where(~is_held_out()))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
