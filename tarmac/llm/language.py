"""Language identification with bit-sliced Bloom filters of n-grams.

Every slot of the filter holds one bit per language. The slots of an n-gram,
combined by AND, give at once all languages in which the n-gram is usual. A text
counts its n-grams per language, corrected for the filter's false positives, and
the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bloom import PROBES, bits_for, slots
from tarmac.llm.tables import id_and_text
from tarmac.llm.textbytes import Hasher, Piece, as_long, lower_ascii, mix, pieces, windows

WIDTHS = (2, 3, 5)  # bytes
SAMPLE = 20_000  # labelled documents that training reads at most, about; each language has an equal part of them
BITS = 64  # languages that one mask holds
MIN_SHARE = 0.005  # of a language's documents that hold a usual n-gram
MIN_OF_BEST = 0.2  # against the language where the n-gram is most usual
UNKNOWN = "und"


def grams(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every n-gram, A-Z in lower case. Each text has a space added at its start and end by its neighbours' gap."""
    sizes = np.diff(piece.starts) + 2
    padded = np.full(int(sizes.sum()), 32, np.uint8)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(piece)), np.diff(piece.starts))
    padded[np.arange(len(piece.data)) + 2 * owner + 1] = lower_ascii(piece.data)
    hasher, of_byte = Hasher(padded), np.repeat(np.arange(len(piece)), sizes)
    found = [(windows(hasher, w), of_byte[: len(padded) - w + 1], of_byte[w - 1 :]) for w in WIDTHS if len(padded) >= w]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, int)
    inside = [first == last for _, first, last in found]
    return np.concatenate([h[i] for (h, _, _), i in zip(found, inside, strict=True)]), np.concatenate([t[i] for (_, t, _), i in zip(found, inside, strict=True)])


@dataclass
class LanguageFilter:
    """Learned languages and, for each BITS of them, an array of masks: per slot one bit for each language."""

    languages: list[str]
    masks: list[np.ndarray]

    def __post_init__(self) -> None:
        self.bits = [self.masks[k // BITS].dtype.type(1 << k % BITS) for k in range(len(self.languages))]
        self.false_positives = [np.mean((self.masks[k // BITS] & bit) != 0) ** PROBES for k, bit in enumerate(self.bits)]

    def counts(self, hashes: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """n-grams per text and language, less the expected false positives."""
        total = np.bincount(texts, minlength=n)
        out = np.zeros((n, len(self.languages)))
        for k, (bit, wrong) in enumerate(zip(self.bits, self.false_positives, strict=True)):
            if k % BITS == 0:
                masks, mask = self.masks[k // BITS], None
                for at in slots(hashes, len(masks)):
                    mask = masks[at] if mask is None else mask & masks[at]
            hits = np.bincount(texts[(mask & bit) != 0], minlength=n)
            out[:, k] = np.maximum(0, (hits - wrong * total) / (1 - wrong + 1e-9))
        return out


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn from rows (doc_id, text, lang); null languages are left out.

    About `sample` rows are read, chosen by a hash of their id: as many of each
    language, and all rows of a language that has fewer, so that none is missed.
    """
    labelled = labelled.where("lang is not null")
    present = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if not present:
        return LanguageFilter([], [])
    each = max(1, sample // len(present))
    large = {name: int(each / n * (1 << 53)) for name, n in present.items() if n > each}
    chosen = labelled
    if large:
        limit = F.try_element_at(F.create_map(*[F.lit(x) for kv in large.items() for x in kv]), F.col("lang"))
        chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 53)) < F.coalesce(limit, F.lit(1 << 53)))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for piece in pieces(batch.column(0)):
                hashes, texts = grams(piece)
                _, first = np.unique(mix(hashes) + texts.astype(np.uint64), return_index=True)
                for name in set(names[piece.first : piece.first + len(piece)]):
                    found, count = np.unique(hashes[first][names[piece.first + texts[first]] == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(as_long(found)), pa.array(count.astype(np.int64))], ["lang", "gram", "n"]
                    )

    sizes = {r["lang"]: r["count"] for r in chosen.groupBy("lang").count().collect()}  # a row per language
    languages = sorted(sizes)
    rate = F.col("n") / F.element_at(F.create_map(*[F.lit(x) for kv in sizes.items() for x in kv]), F.col("lang"))
    usual = (
        chosen.select("text", "lang").mapInArrow(held, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .where(rate >= MIN_SHARE)
        .groupBy("gram").agg(F.map_from_entries(F.collect_list(F.struct("lang", rate.alias("rate")))).alias("rates"))
        .select("gram", F.array(*[F.coalesce(F.try_element_at("rates", F.lit(name)), F.lit(0.0)) for name in languages]).alias("rates"))
    )
    # A gram's shares sum to at most the grams of an average document, so at most (grams of a document) / MIN_SHARE rows arrive per language.
    table = usual.toArrow()
    rates = np.array(table["rates"].combine_chunks().values).reshape(-1, len(languages)) if len(table) else np.zeros((0, len(languages)))
    member = (rates >= MIN_SHARE) & (rates >= MIN_OF_BEST * rates.max(1, keepdims=True, initial=0))
    # The narrowest masks that hold all languages, so that more of the filter stays in the processor's cache.
    masks = [np.zeros(bits_for(len(table), each=16), np.min_scalar_type((1 << min(BITS, len(languages) - k)) - 1)) for k in range(0, len(languages), BITS)]
    hashes = table["gram"].to_numpy().view(np.uint64) if len(table) else np.zeros(0, np.uint64)
    for k in range(len(languages)):
        held_by = masks[k // BITS]
        for at in slots(hashes[member[:, k]], len(held_by)):
            held_by[at] |= held_by.dtype.type(1 << k % BITS)
    return LanguageFilter(languages, masks)


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred, score.

    lang_pred is a learned language and score its part of all languages' counts.
    A text without a letter, null or empty, is "und" with score 0, and so is
    every text when nothing was learned. Where no n-gram is known, or several
    languages have the same count, the first in alphabetical order is taken. Ids
    and repeated rows are passed on as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages + [UNKNOWN], object)
        for batch in batches:
            letter = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for piece in pieces(batch.column(1)):
                known = letter[piece.first : piece.first + len(piece)] & (len(names) > 1)
                best, score = np.full(len(piece), len(names) - 1), np.zeros(len(piece))
                if len(names) > 1:
                    counts = shared.value.counts(*grams(piece), len(piece))
                    best = np.where(known, counts.argmax(1), best)
                    score = np.where(known, np.maximum(counts.max(1), 1e-9) / np.maximum(counts.sum(1), 1e-9), 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))], ["doc_id", "lang_pred", "score"]
                )

    rows = id_and_text(docs, id_col=id_col, text_col=text_col).withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
