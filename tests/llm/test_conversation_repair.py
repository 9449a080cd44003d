"""Conversation repair against a plain search over all edits. All turns here are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm.conversation_repair import conversation_audits, finish, joined_digests, parse, repaired_turns

GRAMMAR = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("(s?(ua)*u?)?")


def plain_repair(rows):
    """Cheapest (cost, audit, output initials) by trying edits in order of cost. Rows are (initial, must go, truncated)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        if (at, out[-1:]) in done:
            continue
        if at == len(rows) and GRAMMAR.fullmatch(out):
            return cost, audit
        initial, must_go, cut = rows[at] if at < len(rows) else ("", True, False)
        steps = [(3, "I", at, r) for r in "ua"]
        if at < len(rows):
            steps.append((4, "D", at + 1, ""))
            if not must_go:
                steps += [(3 * cut, "K", at + 1, initial)] + [(3 + 3 * cut, "R", at + 1, r) for r in "ua"]
        for more, letter, after, pushed in steps:
            if BEGINNING.fullmatch(out + pushed) and (letter != "K" or pushed) and len(audit) < 3 * len(rows) + 3:
                heapq.heappush(heap, (cost + more, audit + letter, after, out + pushed))
    raise AssertionError


def plain_edits(rows):
    """As plain_repair, keeping for each place and last role the least (cost, audit)."""
    tops = {"": (0, "")}
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(tops):
        for _ in range(4):
            for top, (cost, audit) in list(tops.items()):
                for r in set(follows[top]) - {"s"}:
                    tops[r] = min(tops.get(r, (10**9, "")), (cost + 3, audit + "I"))
        return tops

    for initial, must_go, cut in rows:
        after = {}
        for top, (cost, audit) in insert(tops).items():
            ways = [(cost + 4, audit + "D", top)]
            if not must_go:
                ways += [(cost + 3 * cut, audit + "K", initial)] if initial and initial in follows[top] else []
                ways += [(cost + 3 + 3 * cut, audit + "R", r) for r in set(follows[top]) - {"s"}]
            for c, a, t in ways:
                after[t] = min(after.get(t, (10**9, "")), (c, a))
        tops = after
    return min(v for t, v in insert(tops).items() if t in ("", "a"))


def test_parser_finds_the_cheapest_first_repair():
    rng = random.Random(3)
    for _ in range(400):
        rows = [(rng.choice("suuaax").replace("x", ""), rng.random() < 0.2, rng.random() < 0.3) for _ in range(rng.randrange(0, 9))]
        assert finish(parse(rows)) == plain_edits(rows), rows
        if len(rows) < 5:
            assert plain_repair(rows) == plain_edits(rows), rows


def plain_conversations(rows):
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        talks[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv_id, turns in talks.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), hashlib.sha256(t[2].encode()).digest()))
        counts, seen, read = [0, 0, 0], set(), []
        for _, role, text in turns:
            body = text.strip("\x20\x09\x0a\x0b\x0c\x0d")
            faults = [not body, (role, text) in seen, body[-1:] not in tuple(".!?")]
            seen.add((role, text))
            if any(faults):
                counts[faults.index(True)] += 1
            read.append((role[:1] if role[:1] in ("s", "u", "a") else "", faults[0] or faults[1], faults[2]))
        cost, audit = plain_edits(read)
        kept, left = [], iter(turns)
        for letter in audit:
            role, text = ("", "") if letter == "I" else next(left)[1:]
            if letter != "D":
                due = "user" if not kept or kept[-1][0] != "u" else "assistant"
                kept.append(f"{role if letter == 'K' else due}:{text}")
        known = [t for t, _, _ in turns if t is not None]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv_id] = (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


@pytest.fixture
def made_up_turns():
    rng = random.Random(5)
    texts = ["Hello there.", "What now?", "cut off", "", " \t", None, "Ça va!", "line\nbreak."]
    rows = []
    for conv_id in [None, *range(40)]:
        for turn in range(rng.randrange(1, 9)):
            row = (conv_id, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), rng.choice(texts) if rng.random() < 0.5 else f"Words {rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 2])
    # One conversation that many partitions share, with repeats far apart
    rows += [(99, k, ["user", "assistant"][k % 2], f"Turn {k % 700}" + "." * (k % 5 > 0)) for k in range(1500) if k % 11]
    return rows


def test_conversations_equal_the_plain_version(spark, made_up_turns):
    rows = spark.createDataFrame(made_up_turns, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("a column that the operator has a name for, too"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        audits = conversation_audits(rows)
        digests = {r.conv_id: r.repaired_sha256 for r in joined_digests(repaired_turns(rows, audits)).collect()}
        found = {r.conv_id: (*tuple(r)[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in audits.collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == plain_conversations(made_up_turns)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = conversation_audits(rows)
    assert audits.count() == 0 and repaired_turns(rows, audits).count() == 0
