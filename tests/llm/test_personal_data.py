"""Personal data in texts against plain patterns. All addresses and numbers are made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from cellflow.llm.personal_data import find_personal_data, spans_as_text, train_classifier

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
    found += [(m.start(), 2, "card", m.end()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def found_in(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(spark, docs).select("doc_id", *(spans_as_text(F.col(c)).alias(c) for c in ("standard", "spans")))
    return {r.doc_id: (r.standard, r.spans) for r in found.collect()}


def test_standard_forms(spark):
    draw = random.Random(6)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234.5678", "+1", "a.b@c.de", "x@y", "@", "10.0.0.1", "256.1.1.1.1.1",
             " ", "\n", "é", "漢", "😀", "7", "12", "-", ".", "+", "user@mail.example.org", "000000000000", "(555) 123-4567"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(1500)]
    texts += ["".join(draw.choices("01 -.+@a", k=60)) for _ in range(1500)]
    found = found_in(spark, texts)
    assert {i: found[i][0] for i in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_long_tables_of_numbers(spark):
    numbers = " ; ".join(str(i % 90_000 + 10) for i in range(200_000))
    cards, long_name = "4111111111111111;" * 20_000, "x" * 5000 + " at " + "y" * 500 + " dot org"
    start = time.time()
    found = found_in(spark, [numbers, cards, "mail " + long_name])
    assert time.time() - start < 60
    assert found[0][0] == "" and found[1][0] == plain(cards)
    assert found[2][1] == f"email:5:{5 + len(long_name)}"


def test_looser_forms_are_told_apart_by_their_surroundings(spark):
    draw = random.Random(9)

    def number():
        return f"{draw.randrange(200, 999)}-{draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"

    texts = [f"Please call {number()} today" for _ in range(60)] + [f"items 12 34.567 89 {draw.randrange(10, 99)}.{draw.randrange(100, 999)}.{draw.randrange(100, 999)}, 5"
                                                                    for _ in range(60)]
    found = found_in(spark, texts)
    assert all(found[i][1] == "phone:12:24" for i in range(60)) and not any(found[i][1] for i in range(60, 120))


def test_traits_matter_beyond_votes():
    # Candidates with one vote are mostly right if alone on a line, as those with all votes are too.
    patterns = {(1, 1, 1, 0, 1, 1): 50, (1, 0, 0, 0, 1, 1): 20, (0, 0, 0, 1, 0, 0): 80, (1, 0, 0, 1, 0, 0): 20}
    intercept, *weights = train_classifier(patterns)
    score = {p: intercept + sum(w * x for w, x in zip(weights, p, strict=True)) for p in patterns}
    assert score[1, 0, 0, 0, 1, 1] > score[1, 0, 0, 1, 0, 0]


def test_empty_table(spark):
    assert find_personal_data(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
