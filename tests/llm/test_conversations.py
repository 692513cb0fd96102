"""Conversation repair against a plain search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pelage.llm import conversations


def plain_repair(rows):
    """The report of one conversation, by a search over (turns done, last role, edits so far)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            break
        if (at, out, audit) in done:
            continue
        done.add((at, out, audit))
        moves = [("I", 3, at, "u"), ("I", 3, at, "a")]
        if at < len(rows):
            moves.append(("D", 4, at + 1, ""))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                moves += [("R", 3 + extra, at + 1, r) for r in "ua"]
                if initials[at]:
                    moves.append(("K", extra, at + 1, initials[at]))
        for letter, more, after, role in moves:
            if re.fullmatch("(s|s?(ua)*u?)", out + role):
                heapq.heappush(queue, (cost + more, audit + letter, after, out + role))
    lines, at, made = [], 0, iter(out)
    for letter in audit:
        at += letter != "I"
        if letter == "D":
            continue
        role = {"u": "user", "a": "assistant"}.get(next(made), "system")
        lines.append(f"{rows[at - 1][1] if letter == 'K' else role}:{'' if letter == 'I' else rows[at - 1][2]}")
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = ["Hi.", "Why?", "No!", "Cut of", "Hi. \n", "", " ", None, "É"]
    rows = [(c, rng.choice([*range(8), None]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"]), rng.choice(texts[:5] * 3 + texts))
            for c in range(150) for _ in range(rng.randrange(1, 7))]
    found = conversations.repair_report(
        spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, at string").repartition(3),
        spark.createDataFrame([(c,) for c in range(151)], "conv_id long"))
    found = {r[0]: tuple(r)[1:] for r in found.collect()}
    grouped = defaultdict(list)
    for c, *rest in rows:
        grouped[c].append(rest)
    assert set(found) == set(range(151))
    assert found[150] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for c, lines in grouped.items():
        assert found[c] == plain_repair(lines), lines


def test_grammar_expands_to_its_sequences():
    rng = random.Random(5)
    sequences = ["", "a", "aaaaa", *("".join(rng.choice("uaUAd") for _ in range(rng.randrange(400))) for _ in range(40)), "ua" * 5000]
    rules, left = conversations.grammar(sequences)

    def expanded(symbol):
        return chr(symbol) if symbol < 256 else "".join(map(expanded, rules[symbol - 256]))

    assert ["".join(expanded(int(s)) for s in part) for part in left] == sequences
    assert sum(map(len, left)) < sum(map(len, sequences)) / 4


def test_a_very_long_conversation_is_solved_whole():
    cost, audit = conversations.cheapest_edits(["s" + "uaUd" * 20000 + "a"])[0]
    assert audit.startswith("K") and len(re.sub("I", "", audit)) == 80002 and cost > 0


def test_no_turns(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and repaired.count() == 0
