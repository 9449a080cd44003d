"""Ranked search against scores summed term by term."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import ranked_search
from tarmac.llm.jobs import ranked_documents, reference_statements
from tarmac.llm.ranked_search import best_documents
from tests.compare import assert_same, duck_over
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(queries, docs, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = defaultdict(list)
    for item, text in queries:
        for i, c in counts:
            m = 50 + (50 * c.total() * n_docs) // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            if score:
                found[item].append((-score, i is None, i or 0))
    return {(item, rank, None if missing else i, -s) for item, hits in found.items() for rank, (s, missing, i) in enumerate(sorted(hits)[:k], 1)}


def test_skipping_loses_no_document(monkeypatch):
    monkeypatch.setattr(ranked_search, "STEP", 16)
    rng = np.random.default_rng(4)
    for _ in range(300):
        best, scores = ranked_search.Best(5), []
        for part in range(4):
            lists, sums = [], np.zeros(150, np.int64)
            for width in rng.choice([2, 10, 60, 140], rng.integers(1, 8)):
                places = np.sort(rng.choice(150, width, replace=False))
                lists.append((places, rng.integers(0, 4000 // width, width)))
                sums[places] += lists[-1][1]
            ranked_search.search(lists, np.arange(150) + 150 * part, best)
            scores += [(-s, i + 150 * part) for i, s in enumerate(sums.tolist()) if s]
        assert [(-s, i) for s, i in zip(best.scores.tolist(), best.ids.tolist(), strict=True)] == sorted(scores)[:5]


def test_long_texts_are_counted_in_spans(monkeypatch):
    monkeypatch.setattr(ranked_search, "SPAN_BYTES", 3)
    assert ranked_search.term_counts("The the\nÉtat, état 12".encode()) == Counter({b"the": 2, "État".encode(): 1, "état".encode(): 1, b"12": 1})


@pytest.mark.parametrize("blocks", [1, 4])
def test_best_documents_equal_the_plain_version(spark, monkeypatch, blocks):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1000 // blocks)
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("the", "É", "日本", "x1", "Zed") for b in range(12)]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60)))) for i in range(400)]
    docs += [(1000, docs[0][1]), (None, docs[1][1]), (1001, None), (1002, ""), (1003, "?!"), (7, docs[7][1])]
    queries = [(q, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 15)))) for q in range(20)] + [(30, None), (31, "..."), (32, "nowhere"), (33, "THE0 the0 zed11")]
    found = best_documents(
        spark.createDataFrame(queries, "item_id long, text string"),
        spark.createDataFrame(docs, "doc_id long, text string").withColumns({"score": F.lit(1), "place": F.lit("x")}), k=7,
    )
    rows = found.collect()
    assert len(rows) == len(plain_search(queries, docs, 7))
    assert {tuple(r) for r in rows} == plain_search(queries, docs, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a word")], "item_id long, doc_id long, text string")
    assert best_documents(some, none).count() == best_documents(none, some).count() == 0


def test_documents_for_stored_items_equal_the_statement(spark):
    assert_same(ranked_documents(spark, data_dir("sf0.001")), duck_over(data_dir("sf0.001")), reference_statements()["ranked_documents"])
