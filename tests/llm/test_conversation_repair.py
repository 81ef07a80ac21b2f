"""Conversation repair against trying every way of editing, on conversations made up for the test."""

import hashlib
import random
import re
from functools import cache

from cellflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, fault int"
BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")


def made(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)


def plain(rows):
    """Figures, audit and checksum of one conversation, by trying all edits."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if BLANK.match(text) else "duplicate" if (role, text) in seen else
                      "truncated" if last not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(at, roles, inserted):
        """Least ``(cost, letters, turns)`` of what follows, after turns with these initials."""
        out = []
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            out.append((0, "", ()))
        wanted = "assistant" if roles[-1:] == "u" else "user"

        def go(cost, letter, to, turn, role):
            step = roles + role[:1] if role else roles
            if role and not re.fullmatch("s?(ua)*u?", step):
                return
            rest = best(to, step, inserted + 1 if letter == "I" else 0)
            if rest:
                out.append((cost + rest[0], letter + rest[1], ((role, turn), *rest[2]) if role else rest[2]))

        if inserted < 2:
            go(2, "I", at, "", wanted)
        if at < len(rows):
            _, role, text = rows[at]
            go(3, "D", at + 1, None, "")
            if faults[at] in ("", "truncated"):
                go(2 + (faults[at] != ""), "R", at + 1, text, wanted)
                if role:
                    go(int(faults[at] != ""), "K", at + 1, text, role)
        return min(out) if out else None

    cost, audit, turns = best(0, "", 0)
    known = sorted({t for t, _, _ in rows if t is not None})
    initials = [r[:1] for _, r, _ in rows]
    return (known[-1] - known[0] + 1 - len(known) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


def repaired(rows):
    audits = repair.audit_conversations(rows).cache()
    sums = {r.conv_id: r.sha256 for r in repair.conversation_checksums(repair.repaired_conversations(rows, audits)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*tuple(r)[1:], sums.get(r.conv_id, empty)) for r in audits.collect()}


def test_every_way_of_editing(spark):
    draw = random.Random(3)
    rows = []
    for conv in range(300):
        turn = 0
        for _ in range(draw.randint(1, 9)):
            turn += draw.choice([0, 1, 1, 1, 1, 3])
            rows.append((conv, draw.choice([turn] * 15 + [None]), draw.choice(["user", "assistant"] * 4 + ["system", "tool", "", None, "User"]),
                         draw.choice(["Yes.", "No!", "Why?\n", "so it", "", None, " \t", f"{turn} é.", f"Text {turn}"])))
    rows += [(None, 1, "user", "Hello."), (None, 2, "user", "Hello?")]
    got = repaired(made(spark, rows))
    assert len(got) == 301
    for conv in [*range(300), None]:
        assert got[conv] == plain([r for r in rows if r[0] == conv]), conv


def test_long_conversations_and_texts(spark):
    roles = ["user", "assistant"]
    rows = [(1, i, roles[i % 2], f"Turn {i}.") for i in range(3000) if i != 1500] + [(2, 0, "user", "word " * 200_000 + "end.")]
    got = repaired(made(spark, rows))
    assert got[1][:7] == (1, 0, 0, 0, 1, 2, "K" * 1500 + "I" + "K" * 1499)
    text = "\n".join(f"{roles[i % 2]}:" + (f"Turn {i}." if i != 1500 else "") for i in range(3000))
    assert got[1][7] == hashlib.sha256(text.encode()).hexdigest()
    assert got[2][5:7] == (2, "KI")


def test_checkpoints_of_any_length_agree():
    draw = random.Random(8)
    for n in (*range(1, 40), 500):
        codes = bytes(draw.randrange(16) for _ in range(n))
        costs = [repair.END]
        for code in reversed(codes):
            costs.append(repair._before(code, costs[-1]))
        state, edits = repair.START, ""
        for code in codes:
            costs.pop()
            letters, state = repair._walk(code, costs[-1], state)
            edits += letters
        assert repair.cheapest_edits(codes) == edits + {repair.SYSTEM: "II", repair.USER: "I"}.get(state, "")


def test_empty_table(spark):
    none = made(spark, [(1, 1, "user", "a")]).limit(0)
    assert repaired(none) == {}
