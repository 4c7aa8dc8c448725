"""Conversation repair against a plain search over all edits. All conversations are made up for these tests."""

import hashlib
import heapq
import random
from itertools import groupby

import pytest

from faena.llm import conversation_repair as repair

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """Cost, audit and messages of the cheapest edits, least audit first, by a search that tries every edit."""
    waiting, done = [(0, "", 0, "", ())], set()
    while waiting:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(kept)

        def go(letter, more, step, role, text):
            message = ((role, text),) if role else ()
            heapq.heappush(waiting, (cost + more, audit + letter, at + step, role[:1] if role else last, kept + message))

        due = {"u": "user", "a": "assistant"}[DUE[last]]
        go("I", 5, 0, due, "")
        if at < len(rows):
            role, text, fault = rows[at]
            go("D", 2, 1, "", "")
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                go("R", more + 1, 1, due, text)
                if role[:1] == due[0] or (role[:1] == "s" and last == ""):
                    go("K", more, 1, role, text)


def expected(turns):
    """The findings and the digest of one conversation, from (turn, role, text) in order."""
    rows, seen, counts = [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        rows.append((role, text, fault))
    dated = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(dated) - min(dated) + 1 - len(set(dated)) if dated else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, kept = cheapest(rows)
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block_bits", [1, 12])
def test_findings_and_messages_equal_a_plain_search(spark, block_bits):
    """Blocks of two messages make most conversations span several."""
    draw, rows = random.Random(block_bits), []
    for conversation in range(150):
        turn = 0
        for _ in range(draw.randint(1, 9)):
            role = draw.choice(["user", "assistant", "assistant", "user", "system", "tool", ""])
            text = draw.choice(["", " \n", "yes.", "no", "well?", "so it is ", "é."]) + draw.choice(["", "", str(draw.randint(0, 9)) + "."])
            number = None if turn == 0 and draw.random() < 0.2 else turn
            rows += [(conversation, number, role, text)] * draw.choice([1, 1, 1, 1, 3])
            if draw.random() < 0.1:  # another message of the same turn
                rows.append((conversation, number, role + "s", text))
            turn += draw.choice([1, 1, 1, 2, 5])
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    findings = repair.inspect_conversations(turns, block_bits)
    digests = repair.message_digests(repair.repair_conversations(turns, findings))
    found = {row.conv_id: row for row in findings.join(digests, "conv_id", "left").collect()}
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        want, row = expected([row[1:] for row in own]), found[conversation]
        got = (*[row[name] for name in repair.FINDINGS], row.audit, row.sha256 or hashlib.sha256(b"").hexdigest())
        assert got == want, conversation


def test_one_long_conversation_among_short_ones(spark):
    """It spans several blocks, holds thousands of copies, and its turns lie far apart."""
    rows = [(1, 3 * turn, ("user", "assistant")[turn % 2], f"{turn}.") for turn in range(9000)]
    rows += [(1, 300, "user", "100.")] * 5000 + [(2, 0, "user", "a."), (2, 1, "assistant", "b.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {row.conv_id: row for row in repair.inspect_conversations(turns).collect()}
    assert found[1].audit == "K" * 101 + "D" * 5000 + "K" * 8899 and found[1].duplicate == 5000
    assert (found[1].gaps, found[1].cost, found[2].audit) == (2 * 8999, 10000, "KK")


def test_nulls_extra_columns_and_no_rows(spark):
    rows = [(1, None, None, None, "x"), (1, 2, "user", "Hi.", "y"), (1, 3, None, "Hm.", "z"), (None, 1, "user", "Lost.", "q")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string")
    findings = repair.inspect_conversations(turns)
    found = {row.conv_id: row.audit for row in findings.collect()}
    assert found == {1: "DKR", None: "D"}
    left = [tuple(row) for row in repair.repair_conversations(turns, findings).collect()]
    assert left == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hm.")]
    assert repair.inspect_conversations(turns.limit(0)).count() == 0
