"""Detection of personal data by several weak labelers and a classifier trained on their votes.

Email addresses, IP addresses, card numbers and phone numbers in standard form are found by patterns
alone. Looser forms, such as ``jane (at) mail dot org`` or a phone number without its country, are
ambiguous. For these, three labelers vote on every candidate: its shape, a gazetteer and the words
before it. Expectation-maximisation estimates from the votes alone how reliable each labeler is, and
the resulting labels train the classifier that decides which candidates are reported. Texts are only
read by column expressions; what is trained works on counts per combination of votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.session import read_table, scratch_path

KINDS = ("email", "ip", "card", "phone")

# Standard forms. Possessive repeats and look-behinds only keep the matcher from trying the same run of
# characters again and again; they match what plain repeats would.
_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:[0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Looser forms.
_WORDY_EMAIL = (rf"(?<!{_LOCAL}){_LOCAL}++(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]++"
                r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z0-9-]++)++")
_LOCAL_PHONE = r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9A-Za-z-])"

#: Gazetteer: common endings of mail domains, and dialling codes of toll-free and mobile numbers.
_KNOWN = (r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk|eu)$"
          r"|^\(?(?:800|888|877|866|855|0800|0900|015[0-9]|016[0-9]|017[0-9]|06|07)\D")
#: Cues that announce contact data, as the last words before it.
_CUE = (r"(?i)(?:e-?mail|mail|contact|write to|reach|phone|tel|telephone|call|mobile|cell|fax|dial|number"
        r"|telefon|kontakt|anrufen|t.l.phone|appelez|llame|correo)[^\p{L}0-9]{0,3}(?:(?:me|us|at|to|is)[^\p{L}0-9]{1,3})?$")
_STRICT = r"[\[(](?:at|dot)[\])]|^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|^[0-9]{3}-[0-9]{3}-[0-9]{4}$"
_CONTEXT_CHARS = 40
#: Matches whose places are counted together.
_BLOCK = 512
_SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"
_FOUND = "array<struct<start:bigint,end:bigint,found:string,before:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _matches(text: Column, pattern: str, passes: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """The matches of a pattern that pass, with their places in code points and the text just before each.

    Appending to an array copies it. So places are counted within blocks of matches first, and a text takes
    time in proportion to its matches, not to their square.
    """
    def place(found: Column) -> Column:
        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["gap"])
            end = start + F.length(pair["match"])
            one = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("found"),
                           F.right(pair["gap"], F.lit(_CONTEXT_CHARS)).alias("before"))
            return F.struct(end.alias("at"), F.when(passes(pair["match"]), F.concat(state["out"], F.array(one)).cast(_FOUND))
                            .otherwise(state["out"]).alias("out"))

        pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                           lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_FOUND).alias("out"))
        blocks = _let(pairs, lambda all_pairs: F.transform(
            F.sequence(F.lit(1), F.size(all_pairs), F.lit(_BLOCK)),
            lambda i: F.aggregate(F.slice(all_pairs, i, F.lit(_BLOCK)), empty, step)))

        def shift(state: Column, block: Column) -> Column:
            moved = F.transform(block["out"], lambda m: F.struct(
                (m["start"] + state["at"]).alias("start"), (m["end"] + state["at"]).alias("end"), m["found"], m["before"]))
            return F.struct((state["at"] + block["at"]).alias("at"),
                            F.concat(state["out"], F.array(moved)).cast(f"array<{_FOUND}>").alias("out"))

        none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{_FOUND}>").alias("out"))
        return F.when(F.size(found) > 0, F.aggregate(blocks, none, shift, lambda state: F.flatten(state["out"]))).otherwise(
            F.array().cast(_FOUND))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 m["end"].alias("end"))).cast(_SPAN)


def standard_spans(text: Column) -> Column:
    """Sorted ``(start, kind, end)`` of all standard forms; ``kind`` is an index into ``KINDS``."""
    email = F.when(F.contains(text, F.lit("@")), _matches(text, _EMAIL))
    ip = _matches(text, _IP, lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    # Most runs of digits are too short, which their length tells without looking at them.
    card = _matches(text, _CARD, lambda m: (F.length(m) >= 12) & F.length(_digits(m)).between(12, 19)
                    & F.call_function("luhn_check", _digits(m)))
    phone = F.when(F.contains(text, F.lit("+")), _matches(text, _PHONE, lambda m: F.length(_digits(m)).between(9, 15)))
    none = F.array().cast(_SPAN)
    return F.array_sort(F.concat(*[F.coalesce(_spans(found, k), none)
                                   for k, found in enumerate((email, ip, card, phone))]))


#: What each labeler says of a candidate, 0 or 1.
VOTES = ("shape", "known", "cue")
#: What the classifier sees besides the votes: other numbers just before, a usual length, a line of its own.
TRAITS = ("listed", "whole", "alone")


def _candidates(text: Column) -> Column:
    """Looser forms with the labelers' votes and other traits, 0 or 1 each."""
    def seen(kind: int, whole: str) -> Callable[[Column], Column]:
        return lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"),
            *[sign.cast("int").alias(name) for name, sign in (
                ("shape", m["found"].rlike(_STRICT)), ("known", m["found"].rlike(_KNOWN)), ("cue", m["before"].rlike(_CUE)),
                ("listed", m["before"].rlike(r"[0-9][^\p{L}0-9]{0,3}$")), ("whole", m["found"].rlike(whole)),
                ("alone", m["before"].rlike(r"(?:^|\n)[ \t]*\z")))])

    kind_of = f"array<struct<start:bigint,kind:int,end:bigint,{','.join(f'{name}:int' for name in VOTES + TRAITS)}>>"
    email = F.when(text.rlike(r"[ \[(]at[ \])]"), F.transform(_matches(text, _WORDY_EMAIL), seen(0, r"[^A-Za-z][A-Za-z]{2,4}$")))
    phone = F.transform(_matches(text, _LOCAL_PHONE), seen(3, r"^(?:[^0-9]*[0-9]){10,11}$"))
    none = F.array().cast(kind_of)
    return F.concat(F.coalesce(email.cast(kind_of), none), phone.cast(kind_of))


Pattern = tuple[int, ...]


def estimate_labels(patterns: dict[Pattern, int], rounds: int = 50) -> dict[Pattern, float]:
    """Probability that a candidate with these votes is personal data, by expectation-maximisation.

    ``patterns`` holds each combination of votes with its number of candidates. Labelers are taken to
    err independently; a majority vote is the starting point, and one made-up right and wrong vote per
    labeler keeps small counts from being taken for certainty.
    """
    belief = {v: sum(v) / len(v) for v in patterns}
    for _ in range(rounds):
        yes = sum(n * belief[v] for v, n in patterns.items())
        no = sum(n * (1 - belief[v]) for v, n in patterns.items())
        hit = [(1.5 + sum(n * belief[v] * v[j] for v, n in patterns.items())) / (2 + yes) for j in range(len(VOTES))]
        false = [(0.5 + sum(n * (1 - belief[v]) * v[j] for v, n in patterns.items())) / (2 + no) for j in range(len(VOTES))]
        for v in patterns:
            odds = math.log((1 + yes) / (1 + no))
            for j, vote in enumerate(v):
                odds += math.log(hit[j] / false[j]) if vote else math.log((1 - hit[j]) / (1 - false[j]))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train_classifier(patterns: dict[Pattern, int], rounds: int = 500) -> list[float]:
    """Intercept and one weight per vote and trait of a logistic regression on the estimated labels.

    ``patterns`` holds each combination of votes and traits with its number of candidates.
    """
    votes: dict[Pattern, int] = {}
    for seen, n in patterns.items():
        votes[seen[:len(VOTES)]] = votes.get(seen[:len(VOTES)], 0) + n
    labels, total = estimate_labels(votes), sum(votes.values())
    weights = [0.0] * (len(VOTES) + len(TRAITS) + 1)
    for _ in range(rounds if total else 0):
        slope = [0.01 * w for w in weights]
        for seen, n in patterns.items():
            x = (1, *seen)
            error = 1 / (1 + math.exp(-sum(w * f for w, f in zip(weights, x, strict=True)))) - labels[seen[:len(VOTES)]]
            slope = [s + n / total * error * f for s, f in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def find_personal_data(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored and null counts as the empty text. Returns
    ``doc_id`` and two sorted arrays of ``(start, kind, end)`` in code points, the end exclusive and
    ``kind`` an index into ``KINDS``: ``standard``, all spans in standard form, and ``spans``, those and
    the looser ones that the trained classifier accepts and that overlap no standard span. Labelers err in
    different ways on addresses and on numbers, so each kind has a classifier of its own. A text takes time in
    proportion to its length.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    path = scratch_path(spark, "candidates")
    (documents.select("doc_id", standard_spans(text).alias("standard"), _candidates(text).alias("loose"))
     .write.parquet(path))
    found, signs = spark.read.parquet(path), VOTES + TRAITS
    # At most one row per kind and combination of signs reaches the driver.
    counts = found.select(F.explode("loose").alias("c")).groupBy("c.kind", *[f"c.{v}" for v in signs]).count().collect()
    kinds = sorted({row["kind"] for row in counts})
    models = {kind: train_classifier({tuple(row[v] for v in signs): row["count"] for row in counts if row["kind"] == kind})
              for kind in kinds}

    def score(c: Column, kind: int) -> Column:
        intercept, *weights = models[kind]
        return sum((c[v] * w for v, w in zip(signs, weights, strict=True)), F.lit(intercept))

    def accepted(c: Column) -> Column:
        scores = [F.when(c["kind"] == kind, score(c, kind)) for kind in kinds]
        return (F.coalesce(*scores, F.lit(0.0)) > 0) & ~F.exists("standard", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    extra = F.transform(F.filter("loose", accepted), lambda c: F.struct(c["start"], c["kind"], c["end"])).cast(_SPAN)
    return found.select("doc_id", "standard", F.array_sort(F.concat("standard", extra)).alias("spans"))


def spans_as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of email addresses, IP addresses, card and phone numbers in each document, and all spans.

    Counts and ``base_sha256``, a digest of the spans as text, cover the standard forms.
    """
    found = find_personal_data(spark, read_table(spark, data_dir, "documents"))
    kinds = F.transform("standard", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_as_text(F.col("standard")), 256).alias("base_sha256"),
                        spans_as_text(F.col("spans")).alias("spans"))
