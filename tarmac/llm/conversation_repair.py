"""Repair of conversations whose turns do not follow the role grammar.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. A generalised LR parser reads the turns and may keep a
turn, delete it, give it another role, or insert an empty turn, each at a price.
Every stack that can still lead to a sound conversation stays alive in one
graph-structured stack: stacks with the same top are merged into the one with the
smallest (cost, audit), and links lead back to the tops that they came from.

Only role initials, fault marks and digests are sorted for parsing, in ranges of
(conversation, turn), so many tasks share a very long conversation: a part that may
continue an earlier one is parsed below each possible top, and the parts are joined
end to end. Texts are moved once, when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarmac.llm.tables import stored

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # by the stack's top: initials that may follow
ROLES = {"u": "user", "a": "assistant"}  # roles that edits may give
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # keeping costs nothing; CUT_OFF is added for each truncated turn that stays
ENDINGS = ".!?"
SPACES = " \t\n\v\f\r"
TOO_DEAR = 12  # from any top, edits for less than this reach what follows any other top

Row = tuple[str, bool, bool]  # role initial, must be deleted, truncated
Tops = tuple[tuple[str, int], ...]  # live tops with their cost above the cheapest, in the order of their audits


@lru_cache(maxsize=None)
def _edits(top: str, row: Row) -> list[tuple[int, str, str]]:
    """Ways to read one row below a top, after up to two inserted turns: (cost, audit, new top)."""
    initial, must_go, cut_off = row
    ways = []
    for inserted in range(3):
        paid, audit = inserted * INSERT, "I" * inserted
        ways.append((paid + DELETE, audit + "D", top))
        if not must_go:
            paid += CUT_OFF * cut_off
            if initial and initial in NEXT[top]:
                ways.append((paid, audit + "K", initial))
            ways += [(paid + RELABEL, audit + "R", role) for role in NEXT[top] if role in ROLES]
        top = next(role for role in NEXT[top] if role in ROLES)
    return ways


@lru_cache(maxsize=None)
def _read(tops: Tops, row: Row) -> tuple[Tops, tuple[tuple[int, str], ...], int]:
    """The tops after one more row, each one's link (earlier top, audit), and the cost that all of them share.

    No audit is the beginning of another one here, as each ends with the edit of
    this row. So the order of two audits is known from the order of the earlier
    ones, and the edits since.
    """
    best: dict[str, tuple[int, int, str]] = {}
    for place, (top, cost) in enumerate(tops):
        for more, audit, after in _edits(top, row):
            way = (cost + more, place, audit)
            best[after] = min(best.get(after, way), way)
    low = min(cost for cost, _, _ in best.values())
    alive = sorted((t for t in best if best[t][0] - low <= TOO_DEAR), key=lambda t: best[t][1:])
    return tuple((t, best[t][0] - low) for t in alive), tuple(best[t][1:] for t in alive), low


def parse(rows: Iterable[Row], start: str = "") -> list[tuple[str, int, str]]:
    """(top, cost, audit) of each stack that is alive after the rows."""
    tops: Tops = ((start, 0),)
    links, total = [], 0
    for row in rows:
        tops, link, more = _read(tops, row)
        links.append(link)
        total += more
    found = []
    for place, (top, cost) in enumerate(tops):
        audit = []
        for link in reversed(links):
            place, edits = link[place]
            audit.append(edits)
        found.append((top, total + cost, "".join(reversed(audit))))
    return found


def finish(stacks: Iterable[tuple[str, int, str]]) -> tuple[int, str]:
    """The cheapest (cost, audit) of a whole conversation; turns that are missing at its end are inserted."""
    missing = {"": 0, "s": 2, "u": 1, "a": 0}
    return min((cost + missing[top] * INSERT, audit + "I" * missing[top]) for top, cost, audit in stacks)


def _by_conversation(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Neighbouring rows with the same first column, across batches."""
    return groupby((row for b in rows for row in zip(*(c.to_pylist() for c in b.columns), strict=True)), itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


_PARTS = "conv_id {id}, part int, first string, last string, first_turn long, last_turn long, low long, n_turns long, blank long, duplicate long, truncated long, illegal long, stacks array<struct<start string, top string, cost long, audit string>>"
_AUDITS = "conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _illegal(before: str | None, after: str) -> bool:
    return before is not None and before + after not in ("su", "ua", "au")


def _parts(schema: pa.Schema) -> Callable:
    def parse_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            part, first_part = TaskContext.get().partitionId(), True
            for conv_id, rows in _by_conversation(batches):
                read: list[Row] = []
                initials, turns, counts = [], [], [0, 0, 0]
                n_illegal, last = 0, None
                for _, turn, _, _, initial, blank, cut_off, again, copies in rows:
                    n_illegal += _illegal(last, initial) + (copies - 1) * _illegal(initial, initial)
                    initials[1:], last = [initial], initial
                    if not turns or turn != turns[-1]:
                        turns.append(turn)
                    counts[0] += blank * copies
                    counts[1] += 0 if blank else copies - 1 + again
                    counts[2] += cut_off and not blank and not again
                    mark = initial if initial in ("s", "u", "a") else ""
                    read.append((mark, blank or again, cut_off))
                    read += [(mark, True, cut_off)] * (copies - 1)
                known = [t for t in turns if t is not None]
                stacks = [(start, *stack) for start in (NEXT if first_part else [""]) for stack in parse(read, start)]
                first_part = False
                yield (
                    conv_id, part, initials[0], initials[-1], turns[0], turns[-1], known[0] if known else None, len(known), *counts, n_illegal,
                    [dict(zip(("start", "top", "cost", "audit"), s, strict=True)) for s in stacks],
                )

        yield from _batches(parts(), schema)

    return parse_parts


def _joined(schema: pa.Schema) -> Callable:
    def join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audits() -> Iterator[tuple]:
            for conv_id, parts in _by_conversation(batches):
                stacks, sums = {"": (0, "")}, [0] * 5
                last = last_turn = low = high = None
                for _, _, first, end, first_turn, end_turn, part_low, *counts, options in parts:
                    sums = [a + b for a, b in zip(sums, counts, strict=True)]
                    sums[0] -= first_turn is not None and first_turn == last_turn
                    sums[4] += _illegal(last, first)
                    last, last_turn = end, end_turn
                    low, high = (part_low if low is None else low), (high if end_turn is None else end_turn)
                    after: dict[str, tuple[int, str]] = {}
                    for way in options:
                        if way["start"] in stacks:
                            cost, audit = stacks[way["start"]]
                            found = (cost + way["cost"], audit + way["audit"])
                            after[way["top"]] = min(after.get(way["top"], found), found)
                    stacks = after
                yield conv_id, 0 if low is None else high - low + 1 - sums[0], *sums[1:], *finish((t, *s) for t, s in stacks.items())

        yield from _batches(audits(), schema)

    return join_parts


def _arrow(ddl: str, conv_ids: DataFrame) -> tuple[str, pa.Schema]:
    """A DDL text with the type of the conversation ids filled in, and the same as an Arrow schema."""
    ddl = ddl.format(id=conv_ids.schema["conv_id"].dataType.simpleString())
    return ddl, to_arrow_schema(StructType.fromDDL(ddl))


def _turns(rows: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).withColumn("digest", F.unhex(F.sha2("text", 256)))


def conversation_audits(rows: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of (conv_id, turn, role, text).

    Returns one row per conversation: conv_id; gaps (turn numbers missing between the
    first and last); blank, duplicate and truncated turns, each turn counted by the
    first of these that it shows; illegal (neighbouring turns whose roles may not
    follow each other); cost; and audit, one letter per edit in order: K keep,
    D delete, R other role, I insert. Of equally cheap repairs the first in
    alphabetical order is taken.

    Turns are ordered by number (nulls first), then by role and text digest. Null
    roles and texts count as one space, so such texts are blank. Blank and repeated
    turns are always deleted. Rows without a conv_id form one conversation. An empty
    table gives an empty result.
    """
    text = F.rtrim("text", F.lit(SPACES))
    order = ["conv_id", "turn", "role", "digest"]
    marks = _turns(rows).select(*order, F.left("role", F.lit(1)).alias("initial"), (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(*ENDINGS)).alias("cut_off"))
    marks = stored(marks.groupBy(*marks.columns).agg(F.count(F.lit(1)).alias("copies")), "turn-marks")
    # A null turn comes before all others, so it is the first where there is one.
    repeated = marks.groupBy("conv_id", "role", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.when(F.count("turn") == F.count(F.lit(1)), F.min("turn")).alias("first")
    )
    repeated = stored(repeated.where("n > 1"), "repeated-turns").select(*(F.col(c).alias(f"{c}_b") for c in ("conv_id", "role", "digest")), "first", "n")
    same = F.lit(True)
    for c in ("conv_id", "role", "digest"):
        same &= F.col(c).eqNullSafe(F.col(f"{c}_b"))
    again = F.col("n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    marked = marks.join(repeated, same, "left").select(*order, "initial", "blank", "cut_off", again.alias("again"), "copies")

    ddl, schema = _arrow(_PARTS, marks)
    parts = marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_parts(schema), ddl)
    ddl, schema = _arrow(_AUDITS, marks)
    return stored(stored(parts, "conversation-parts").repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_joined(schema), ddl), "audits")


def repaired_turns(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit (K, R or I), role, text.

    `audits` comes from conversation_audits over the same rows. The turns of a
    conversation lie behind each other in one partition, in order, and are passed on
    one by one. Inserted turns have an empty text. Conversations without any turn left
    have no row.
    """
    edits = audits.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = edits.unionByName(_turns(rows).withColumn("kind", F.lit(1)))
    ddl, schema = _arrow("conv_id {id}, place long, edit string, role string, text string", audits)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for conv_id, found in _by_conversation(batches):
                audit, place, due = next(found)[4], 0, "u"
                for edit in audit:
                    role, text = ("", "") if edit == "I" else next(found)[3:5]
                    if edit == "D":
                        continue
                    if edit != "K":
                        role = ROLES[due]
                    due = "a" if role[:1] == "u" else "u"
                    yield conv_id, place, edit, role, text
                    place += 1

        yield from _batches(turns(), schema)

    return both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest").select("conv_id", "kind", "turn", "role", "text").mapInArrow(apply, ddl)


def joined_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, from ordered turns as repaired_turns() gives them: conv_id, repaired_sha256."""
    ddl, schema = _arrow("conv_id {id}, repaired_sha256 string", turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in _by_conversation(batches):
                done = hashlib.sha256()
                for _, place, _, role, text in rows:
                    done.update(f"{chr(10) if place else ''}{role}:{text}".encode())
                yield conv_id, done.hexdigest()

        yield from _batches(digests(), schema)

    return turns.mapInArrow(digest, ddl)

