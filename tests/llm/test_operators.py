"""Each operator against its plain definition, on small tables with odd rows.

All texts here are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tarmac.llm import long_repeats, near_dedup
from tarmac.llm.components import connected_components
from tarmac.llm.exact_dedup import exact_groups, merge_sorted
from tarmac.llm.line_dedup import drop_repeated_lines
from tarmac.llm.long_repeats import drop_long_repeats
from tarmac.llm.near_dedup import near_duplicate_groups
from tarmac.llm.quality_rules import apply_quality_rules
from tarmac.llm.textbytes import as_long, pieces
from tests.llm import plain


def made_up_rows():
    """Copies, near copies, shared lines and passages, odd white space, nulls, empty and long texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    lines = [prose(8) for _ in range(6)]
    texts = [None, "", " ", "\n\n", "\t x\x0b\r\n", "One", "one", "one  two", "ONE\ttwo", "x" * 3000, "ab" * 900, "É é", "\x1c\x85\xa0 z", "🙂 " * 300]
    for _ in range(12):
        base = prose(rng.randint(20, 160)).split()
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        texts.append("  ".join(base).upper())
    passage = prose(120)
    for _ in range(60):
        parts = [prose(rng.randint(1, 90)) for _ in range(rng.randint(1, 4))] + rng.sample(lines, rng.randint(0, 3))
        parts += [passage[rng.randrange(200) : rng.randrange(400, len(passage))]] * rng.choice([0, 0, 1, 2])
        rng.shuffle(parts)
        texts.append("\n".join(parts))
    texts += rng.sample(texts, 20)
    texts.append(prose(20_000))
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


ROWS = made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with more columns, whose names the operators use themselves."""
    rows = [(t, i, None if i % 7 == 0 else f"host{i % 3}", "x", i, "y") for i, t in ROWS]
    return spark.createDataFrame(rows, "text string, doc_id long, source string, keep_id string, n long, lines string").repartition(5)


def by_id(df, *columns):
    found = df.select("doc_id", *columns).collect()
    assert len({r[0] for r in found}) == len(found)
    return {r[0]: tuple(r[1:]) for r in found}


def test_exact_groups(docs):
    assert by_id(exact_groups(docs), "keep_id", "group_size", "kept", "text_sha256") == plain.exact_groups(ROWS)


def test_runs_merge_over_batch_borders():
    """The same text in neighbouring batches, whose schemas differ in what may be null."""
    kinds = {"digest": pa.string(), "n_bytes": pa.int64(), "keep_id": pa.int64(), "size": pa.int64()}
    schema = lambda strict: pa.schema([pa.field(n, t, nullable=not strict) for n, t in kinds.items()])
    rows = [[("a", 1, 5, 1), ("b", 1, 9, 1)], [], [("b", 1, 4, 2)], [("b", 1, 7, 1), ("b", 2, 3, 1), ("c", 1, 8, 1)]]
    batches = [pa.RecordBatch.from_pylist([dict(zip(kinds, r, strict=True)) for r in part], schema(i % 2)) for i, part in enumerate(rows)]
    merged = [tuple(r.values()) for b in merge_sorted(iter(batches)) for r in b.to_pylist()]
    assert merged == [("a", 1, 5, 1), ("b", 1, 4, 4), ("b", 2, 3, 1), ("c", 1, 8, 1)]


def test_near_duplicate_groups(docs):
    assert by_id(near_duplicate_groups(docs), "n_shingles", "component_id", "kept") == plain.near_groups(ROWS)


def from_template(n, own, seed):
    """`n` texts of one template of 200 words, each with `own` words of its own at its end; every tenth has a near copy."""
    rng = random.Random(seed)
    template = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    texts = []
    for i in range(n):
        texts.append(template + [f"{seed}-{i}-{j}" for j in range(own)])
        if i % 10 == 0:
            texts.append([*texts[-1][:-3], "and", "so", "on"])
    return [" ".join(t) for t in texts]


def test_near_duplicates_among_documents_of_one_template(spark):
    """Documents that share 69, 74 and 76 percent: only the last are linked, apart from near copies."""
    rows = list(enumerate(from_template(40, 44, 1) + from_template(40, 34, 2) + from_template(20, 30, 3)))
    random.Random(1).shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "n_shingles", "component_id", "kept") == plain.near_groups(rows)


def test_dissimilar_sets_part_though_their_first_shingles_are_the_same(spark):
    """Sets 1, 2 and 3 share 100 shingles. Only 3 is like 1; what 2 has beside them is frequent, so it comes last in the order."""
    rng = np.random.default_rng(5)
    common, x, y = np.split(rng.integers(0, 2**64, 160, dtype=np.uint64), [100, 130])
    own = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    sets = {1: [common, x], 2: [common, y], 3: [common, x[:25], own(5)]} | {k: [x, y, own(1000)] for k in range(4, 12)}
    rows = [(k, as_long(v).tolist(), near_dedup.parities(v).tolist()) for k, v in ((k, np.concatenate(v)) for k, v in sets.items())]
    classes = spark.createDataFrame([(k, k, True) for k in sets], "class_id long, component long, outside boolean")
    found = near_dedup._between_components(classes, spark.createDataFrame(rows, "class_id long, shingles array<long>, parity array<long>"))
    assert {frozenset(r) for r in found.collect()} == {frozenset((1, 3))}


def test_near_duplicates_through_a_chain(spark):
    """Links count through others: neighbours in the chain are similar, its ends are not."""
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(words[8 * k : 8 * k + 100])) for k in range(25)]
    expected = plain.near_groups(rows)
    assert {c for _, c, _ in expected.values()} == {0}
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "n_shingles", "component_id", "kept") == expected


def test_drop_repeated_lines(docs):
    assert by_id(drop_repeated_lines(docs), "n_lines", "n_dropped", "kept_sha256") == plain.repeated_lines(ROWS)


@pytest.mark.parametrize("length", [400, 60])
def test_drop_long_repeats(docs, length):
    assert by_id(drop_long_repeats(docs, length), "n_bytes", "n_removed", "n_spans", "kept_sha256") == plain.long_repeats(ROWS, length)


def test_long_texts_are_searched_in_blocks(monkeypatch):
    """Every window lies in one block, and has the same anchor as in the whole text."""
    monkeypatch.setattr(long_repeats, "BLOCK_BYTES", 700)
    texts = ["x" * 10, "", random.Random(6).randbytes(2500).hex(), "ab" * 1500, "short"]

    def windows(parts):
        found = set()
        for begin, piece in parts:
            runs, _ = long_repeats.window_runs(piece, 60)
            for text, start, count, anchor in zip(runs.text, runs.start, runs.count, runs.anchor, strict=True):
                at = begin + start - piece.starts[text]
                new = {(piece.first + text, at + k, anchor) for k in range(count)}
                assert not new & found
                found |= new
        return found

    assert windows(long_repeats.blocks(pa.array(texts), 60)) == windows((0, piece) for piece in pieces(pa.array(texts)))


def test_regular_patterns_do_not_collide(spark):
    """Two strings whose polynomials are equal modulo every power of two up to 64 bits."""
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    rows = [(k, f"{text}\nline {k}") for k, text in enumerate([one, one, other, other])]
    rows += [(10, f"{one}\n{other}"), (11, " ".join([one, other] * 3 + ["x"])), (12, " ".join([other, one] * 3 + ["x"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'host' as source")
    assert by_id(near_duplicate_groups(docs), "n_shingles", "component_id", "kept") == plain.near_groups(rows)
    assert by_id(drop_repeated_lines(docs.where("doc_id < 4")), "n_lines", "n_dropped", "kept_sha256") == plain.repeated_lines(rows[:4])
    assert by_id(apply_quality_rules(docs), "n_dup_lines") == {i: (plain.measures(text)[3],) for i, text in rows}


def test_quality_measures(docs):
    found = by_id(apply_quality_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in ROWS:
        *measured, failed, kept = found[i]
        assert tuple(measured) == plain.measures(text), repr(text)[:80]
        assert failed == (measured[0] < 20 or 100 * measured[4] > 30 * measured[0])
        assert not (failed and kept)


def test_documents_of_frequent_lines_are_rejected(spark):
    furniture = ["all the news of the day from our own writers", "sign in to read more about this and other things"]
    story = lambda k: " ".join(f"word{k}x{j}" for j in range(40))
    rows = [(k, f"{furniture[0]}\n{story(k)}\n{furniture[1]}", "a") for k in range(40)]
    rows += [(100 + k, "\n".join([f"page {k} of {k}", *furniture, furniture[0] + "!"[: k % 2]]), "a") for k in range(10)]
    rows += [(200, "\n".join(["page 7 of 8", *furniture]), "b")]
    rows += [(300 + k, "a copied text whose lines are all frequent\n" + story(999) + "\nand which is still a good one", "a") for k in range(50)]
    found = by_id(apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert {i for i, (kept,) in found.items() if not kept} == {100 + k for k in range(10)}


def test_frequent_lines_are_counted_by_document(spark):
    """A menu whose inner lines have the same neighbours everywhere is frequent; a line that one document repeats is not."""
    menu = [f"menu entry number {k} of the site" for k in range(6)]
    refrain = "a refrain that one song repeats"
    story = lambda k: " ".join(f"word{k}x{j}" for j in range(40))
    rows = [(k, "\n".join([f"page {k}", *menu]), "a") for k in range(30)]
    rows += [(100 + k, "\n".join([*menu[:3], f" {story(k)}", "", menu[3].upper() + " "]), "a") for k in range(3)]
    song = "\n".join(f"{refrain}\nverse {k} {story(k)}" for k in range(200, 225))
    rows += [(200, song, "a"), (201, "\n".join([*menu, story(7)]), "b"), (None, f"{menu[1]}\n{story(8)}", "a")]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, r in found.items() if not r.kept} == set(range(30))
    assert [found[100 + k].text for k in range(3)] == [f" {story(k)}\n" for k in range(3)]
    assert (found[200].text, found[200].n_frequent_words) == (song, 0)
    assert found[201].text == rows[-2][1] and found[None].text == story(8)
    assert all(r.kept_sha256 == plain.sha(r.text) for r in found.values())


def test_pipeline_passes_texts_on_without_frequent_lines(spark):
    """Also lines that are too short for the line deduplication that follows."""
    story = lambda k: " ".join(f"word{k}x{j}" for j in range(40))
    rows = [(k, f"Home\n{story(k)}", "en", "a", 0) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.good_quality(spark, docs, "").collect()
    assert sorted(map(tuple, found)) == [(k, story(k), "en", "a", len(story(k))) for k in range(30)]


def test_components(spark):
    links = [(5, 2), (2, 9), (9, 9), (7, 8), (8, 7), (11, 10), (10, 12), (12, 13), (13, 14), (14, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted([(n, 2) for n in (2, 5, 9, 10, 11, 12, 13, 14)] + [(7, 7), (8, 7)])


def test_ordinary_lines_stay_on_large_hosts(spark):
    """"introduction" stands in 1 percent of the pages, the menu in 2 percent; each is far above the limit for small hosts."""
    body = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    first = lambda i: "introduction\n" if i % 100 == 0 else "home news contact\n" if i % 50 == 1 else ""
    docs = spark.createDataFrame([(i, first(i) + body(i), "h") for i in range(3000)], "doc_id long, text string, source string")
    found = by_id(apply_quality_rules(docs), "text", "kept")
    assert found == {i: (body(i) if i % 50 == 1 else first(i) + body(i), True) for i in range(3000)}


@pytest.mark.parametrize("operator", [exact_groups, near_duplicate_groups, drop_repeated_lines, drop_long_repeats, apply_quality_rules])
def test_no_ids_repeated_rows_and_no_rows(spark, operator):
    schema = "doc_id long, text string, source string"
    text = " ".join(f"word{k}" for k in range(90))
    rows = [(None, text, None), (1, text, "a"), (1, text, "a"), (2, None, "a"), (None, None, None)]
    assert operator(spark.createDataFrame(rows, schema)).count() == len(rows)
    assert operator(spark.createDataFrame([], schema)).count() == 0
