"""Best documents for each query text, by weighted term frequencies.

Queries are few and documents many, so every task gets a block of queries and
searches its own documents. A first pass counts documents per query term over the
whole corpus. The second builds inverted lists in memory, some thousand documents
at a time, and answers all queries from them in two ways joined together:

* Short lists are read term by term and summed into accumulators. The filled
  accumulators then act as one more list, with the largest sum as its bound.
* That list and the long ones are read document by document. Lists whose bounds
  together cannot lift a document into the results so far propose none, and are
  only looked up at the places of documents that may still get in.

Each task passes on its best documents per query, from which Spark takes the best.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import id_and_text

QUERY_BYTES = 4 << 20  # query text that is held at once
SPAN_BYTES = 1 << 20  # text that is split into words at once
LIST_DOCS, LIST_ENTRIES = 16_384, 2_000_000  # documents and entries in one set of inverted lists
SHORT_LISTS = 0.25  # of a query's entries are read term by term
STEP = 4096  # documents between two looks at the bounds
NO_ID = 2**63 - 1

# Terms are runs of letters, digits and anything outside ASCII; A-Z count as a-z.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def term_counts(text: bytes | None) -> Counter[bytes]:
    """Occurrences of each term of a UTF-8 text; null has none."""
    plain, at, counts = (text or b"").translate(_TERM_BYTES), 0, Counter()
    while at < len(plain):
        end = plain.find(b" ", at + SPAN_BYTES)
        end = len(plain) if end < 0 else end
        counts.update(plain[at:end].split())
        at = end
    return counts


@dataclass
class Lists:
    """Inverted lists of some documents for numbered terms."""

    ids: array = field(default_factory=lambda: array("q"))
    lengths: array = field(default_factory=lambda: array("q"))
    terms: array = field(default_factory=lambda: array("i"))
    places: array = field(default_factory=lambda: array("i"))
    counts: array = field(default_factory=lambda: array("q"))

    def add(self, doc_id: int, counts: Counter[bytes], numbers: dict[bytes, int]) -> None:
        for term, n in counts.items():
            number = numbers.get(term)
            if number is not None:
                self.terms.append(number)
                self.places.append(len(self.ids))
                self.counts.append(n)
        self.ids.append(doc_id)
        self.lengths.append(counts.total())

    def full(self) -> bool:
        return len(self.ids) >= LIST_DOCS or len(self.terms) >= LIST_ENTRIES

    def scored(self, weights: np.ndarray, n_docs: int, n_terms: int) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """Document ids in ascending order, and by term the places of its documents with what it adds to their scores."""
        ids, lengths = np.array(self.ids), np.array(self.lengths)
        terms, counts = np.array(self.terms), np.array(self.counts)
        order = np.argsort(ids, kind="stable")
        place = np.argsort(order)[np.array(self.places, int)]
        scale = 50 + 50 * lengths[order] * n_docs // max(1, n_terms)
        sort = np.lexsort((place, terms))
        terms, place, counts = terms[sort], place[sort], counts[sort]
        points = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * scale[place]))
        cuts = np.flatnonzero(np.diff(terms)) + 1
        starts = np.r_[0, cuts] if len(terms) else cuts
        return ids[order], {int(terms[a]): part for a, part in zip(starts, zip(np.split(place, cuts), np.split(points, cuts), strict=True), strict=False)}


class Best:
    """The k best (score, id) of one query so far; of equal scores the smaller ids stay."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The score that a document must reach to get in."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        top = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[top], ids[top]


def search(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add the best documents for the terms with these lists of (places, points)."""
    lists = sorted(lists, key=lambda entries: len(entries[0]))
    sizes = np.cumsum([len(places) for places, _ in lists])
    n_short = int(np.searchsorted(sizes, SHORT_LISTS * sizes[-1], "right"))
    sums = np.zeros(len(ids), np.int64)
    for places, points in lists[:n_short]:
        sums[places] += points
    filled = np.flatnonzero(sums)
    readers = [(filled, sums[filled]), *lists[n_short:]]
    readers = sorted(((int(points.max()), places, points) for places, points in readers if len(places)), key=lambda r: r[0])
    bounds = np.cumsum([bound for bound, _, _ in readers])
    for start in range(0, len(ids), STEP):
        needed = best.needed
        n_idle = int(np.searchsorted(bounds, needed, "left"))  # together these stay below the needed score
        if n_idle == len(readers):
            return
        window = np.zeros(min(STEP, len(ids) - start), np.int64)
        for _, places, points in readers[n_idle:]:
            a, b = np.searchsorted(places, (start, start + STEP))
            window[places[a:b] - start] += points[a:b]
        found = np.flatnonzero(window)
        scores = window[found]
        for rest, (_, places, points) in zip(bounds[:n_idle][::-1], readers[:n_idle][::-1], strict=True):
            able = scores + rest >= needed
            found, scores = found[able], scores[able]
            at = np.minimum(np.searchsorted(places, found + start), len(places) - 1)
            scores = scores + np.where(places[at] == found + start, points[at], 0)
        able = scores >= needed
        if able.any():
            best.add(scores[able], ids[found[able] + start])


def _binary(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes | None]]:
    for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
        yield NO_ID if not doc_id.is_valid else doc_id.as_py(), text.cast(pa.large_binary()).as_py()


def _search_block(docs: DataFrame, queries: list[Counter[bytes]], k: int) -> DataFrame:
    """(place, doc_id, score): for each of a few queries the best documents of every task."""
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    context = docs.sparkSession.sparkContext
    known = context.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known.value) + 2, np.int64)
        for batch in batches:
            for _, text in _binary(batch):
                counts = term_counts(text)
                found[[known.value[t] for t in counts if t in known.value]] += 1
                found[-2:] += bool(counts), counts.total()
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(found)), "n": found})

    sums = np.zeros(len(numbers) + 2, np.int64)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        sums[term] = n
    n_docs, n_terms = int(sums[-2]), int(sums[-1])
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in sums[:-2]]
    asked = context.broadcast((np.array(weights, np.int64), [[numbers[t] for t in q] for q in queries]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = asked.value
        best = [Best(k) for _ in wanted]

        def answer(lists: Lists) -> None:
            ids, by_term = lists.scored(weights, n_docs, n_terms)
            for terms, so_far in zip(wanted, best, strict=True):
                found = [by_term[t] for t in terms if t in by_term]
                if found:
                    search(found, ids, so_far)

        lists = Lists()
        for batch in batches:
            for doc_id, text in _binary(batch):
                lists.add(doc_id, term_counts(text), known.value)
                if lists.full():
                    answer(lists)
                    lists = Lists()
        answer(lists)
        yield pa.RecordBatch.from_pydict(
            {"place": np.repeat(np.arange(len(best)), [len(b.ids) for b in best]), "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])}
        )

    return docs.mapInArrow(rank, "place long, doc_id long, score long")


def best_documents(queries: DataFrame, docs: DataFrame, k: int = 50, query_id: str = "item_id", query_text: str = "text", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k best documents of each query with a score above 0: item_id, rank (from 1), doc_id, score.

    A document's score sums, over the query's distinct terms, the term's rarity times
    a share that grows with its occurrences and falls with the document's length; all
    in whole numbers, so results never depend on the order of additions. Equal scores
    go by ascending doc_id. A document without an id comes after others of the same
    score and has a null doc_id. Queries and documents without terms get and give no
    results. Rows that repeat an id are ranked one by one. Queries are answered in
    blocks of some megabytes; each block reads the documents twice.
    """
    docs = id_and_text(docs, id_col=id_col, text_col=text_col)
    queries = queries.select(F.col(query_id).alias("item_id"), F.col(query_text).alias("text"))
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // QUERY_BYTES
    answers = None
    for block in range(n_blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        terms = [term_counts((r.text or "").encode()) for r in rows]
        names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"place long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = _search_block(docs, terms, k).join(F.broadcast(names), "place").withColumn("block", F.lit(block))
        answers = found if answers is None else answers.unionByName(found)
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "doc_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")
