import itertools
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from sensorflow.llm.repair import (SYMBOLS, apply_rules, before, cheapest_edits, conversation_hashes, matrices,
                                   repair_conversations, repair_report, text_of)

SOUND = re.compile(r"(s?(ua)+)?\Z")


def _all_edits(rows, most):
    """(cost, audit, roles) of every way to edit ``rows`` (initial, fault) for at most ``most``."""
    if most < 0:
        return
    if not rows:
        yield 0, "", ""
    for role in "ua" if most >= 2 else "":
        for cost, audit, roles in _all_edits(rows, most - 2):
            yield cost + 2, "I" + audit, role + roles
    if rows:
        (initial, fault), rest = rows[0], rows[1:]
        ways = [("D", 3, "")]
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            ways += [("K", extra, initial), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        for letter, own, role in ways:
            for cost, audit, roles in _all_edits(rest, most - own):
                yield cost + own, letter + audit, role + roles


def _cheapest(rows):
    return min((c, a, r) for c, a, r in _all_edits(rows, 3 * len(rows)) if SOUND.match(r))


def test_edits_are_the_cheapest_and_least_with_and_without_rules():
    rng = random.Random(5)
    faults = ["", "blank", "duplicate", "truncated"]
    rules = [(4, 8), (16, 16), (4, 4), (17, 18), (7, 16)]
    of = matrices(rules)
    cases = [list(p) for n in range(3) for p in itertools.product(range(SYMBOLS), repeat=n)]
    cases += [[rng.choice([0, 4, 4, 8, 8, rng.randrange(16)]) for _ in range(n)] for n in (3, 3, 4) for _ in range(40)]
    cases += [[4, 8, 4, 8], [4, 4, 4, 4], [7, 4, 8]]
    for symbols in cases:
        want = _cheapest([("sua "[s // 4], faults[s % 4]) for s in symbols])
        assert cheapest_edits(symbols, of) == want[:2], symbols
        short = apply_rules(np.array([*symbols, -1]), rules)[:-1].tolist()
        assert cheapest_edits(short, of) == want[:2], symbols


def test_long_patterns_agree_with_and_without_rules():
    rng = random.Random(6)
    rules = [(4, 8), (16, 16), (17, 17), (18, 18), (0, 16)]
    symbols = [s for _ in range(60) for s in rng.choice([[4, 8] * 9, [8, 4], [4, 4, 8], [0, 4, 8], [7, 9, 12]])]
    short = apply_rules(np.array([*symbols, -1]), rules)[:-1].tolist()
    assert len(short) < len(symbols) / 3
    assert cheapest_edits(short, matrices(rules)) == cheapest_edits(symbols, matrices([]))


def test_ropes_compare_like_their_texts():
    texts = ["", "D", "DK", "DKI", "K" * 70, "K" * 69 + "R", "ID"]
    ropes = [*texts, ("D", "K"), (("D", "K"), "I"), ("K" * 35, ("K" * 34, "R")), ("", "ID")]
    for a in ropes:
        for b in ropes:
            assert before(a, b) == (text_of(a) < text_of(b)), (a, b)


def _reports(rows):
    """Reference results by conversation, in plain Python."""
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn is not None, turn, role or "", text or ""))
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0], t[1] or 0, t[2]))
        seen, found = set(), []
        for _, _, role, text in turns:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else ""
            seen.add((role, text))
            found.append((role[:1] or " ", fault))
        numbers = {t[1] for t in turns if t[0]}
        cost, audit, roles = _cheapest(found)
        out, rest = [], iter(turns)
        names = {"u": "user", "a": "assistant"}
        place = 0
        for letter in audit:
            row = None if letter == "I" else next(rest)
            if letter != "D":
                role = row[2] if letter == "K" else names[roles[place]]
                out.append(f"{role}:{row[3] if row else ''}")
                place += 1
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               *(sum(f == x for _, f in found) for x in ("blank", "duplicate", "truncated")),
               sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(found, found[1:])), cost, audit,
               sha256("\n".join(out).encode()).hexdigest())


def test_report_equals_plain_python(spark):
    rng = random.Random(8)  # the turns are made up for the test
    texts = ["Yes.", "No", "Why?", "", "  \n", None, "Good. \t", "schön!", " "]
    rows = [(conv, t if rng.random() < 0.9 else None, rng.choice(["system", "user", "user", "assistant", "tool", None]),
             rng.choice(texts) if rng.random() < 0.6 else f"line {t}.")
            for conv in range(60) for t in rng.sample(range(9), rng.randrange(5))]
    rows = list({(r[0], r[1], r[2]): r for r in rows}.values())  # one order of rows only
    rows += [(77, None, "user", "hi."), (77, None, "user", "hi.")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, place int")
    ids = spark.createDataFrame([(c,) for c in range(60)] + [(77,), (77,)], "conv_id long")
    found = {r.conv_id: tuple(r) for r in repair_report(turns.repartition(6), ids).collect()}
    want = {r[0]: r for r in _reports(rows)}
    empty = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert len(found) == 61
    for conv, row in found.items():
        assert row == want.get(conv, (conv, *empty))


def test_one_long_conversation_and_none(spark):
    turns = spark.range(20_000).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('turn ', id, '.') AS text").where("turn != 9001")
    report, edits = repair_conversations(turns.repartition(5))
    row = report.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 20_000) and row.audit.count("I") == 1
    kept = edits.where("edit = 'K'").orderBy("place").select("turn").collect()
    assert [r.turn for r in kept] == [t for t in range(20_000) if t != 9001]
    assert conversation_hashes(edits).count() == 1
    assert repair_report(turns.limit(0), turns.limit(0)).collect() == []
