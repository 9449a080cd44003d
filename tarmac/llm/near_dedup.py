"""Near-duplicate documents: MinHash with banding, exact confirmation, components.

1. Each text becomes its set of word shingles, and the set a signature of many
   universal-hash minima. Documents with the same set form one class.
2. Bands of the signature put classes into buckets. In each bucket every class
   is compared with the bucket's smallest class only: first by signature, then
   on the full sets. Components of these links settle nearly every bucket.
3. Buckets that still hold several components are finished by an exact prefix
   filter. Shingles that only one component has come first in a common order,
   then rare ones. Two sets can only reach 75 percent when the first few shingles
   of both have one in common, so classes of different components are joined on
   those alone. Documents that merely share a template differ in their own
   shingles, which fill the first places, and never meet. Those that stay just
   below the threshold do meet, and part at once: a few parity bits of each set
   show in how many shingles two sets differ at least.

So no bucket is ever expanded into all its pairs, and no link that joins two
components is lost once the documents share a band. With the defaults a pair at
the threshold shares none with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import id_and_text, stored
from tarmac.llm.textbytes import Piece, StrongHasher, as_long, lower_ascii, mix, pieces, runs, words

WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
PARITIES = 1024  # parts of all shingles; a set has one bit for each
MARGIN = 0.2  # five standard deviations of a similarity estimated from 128 minima

_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def shingle_sets(piece: Piece) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct shingles of WORDS words; of all its words where it has fewer."""
    start, end, owner = words(piece)
    hashes = StrongHasher(lower_ascii(piece.data)).spans(start, end)
    shingles = runs(hashes, WORDS)
    bounds = np.searchsorted(owner, np.arange(len(piece) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= WORDS:
            yield np.unique(shingles[a : b - WORDS + 1])
        else:
            yield runs(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def minima(shingles: np.ndarray, step: int = 2048) -> np.ndarray:
    """The smallest value of the set under each universal hash function (ax + b modulo 2**64, upper half)."""
    low = np.full(len(_FACTOR), 2**32 - 1, np.uint64)
    values = shingles >> np.uint64(32)
    for at in range(0, len(values), step):
        np.minimum(low, ((_FACTOR[:, None] * values[None, at : at + step] + _SHIFT[:, None]) >> np.uint64(32)).min(1), out=low)
    return low


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for piece in pieces(batch.column(1)):
            sizes, marks, bands, sketches = [], [], [], []
            for s in shingle_sets(piece):
                sizes.append(len(s))
                low = minima(s)
                marks.append((int(s.sum()), int(mix(s).sum())) if len(s) else (0, 0))
                bands.append(mix(runs_of_rows(low) + band))
                sketches.append((low & np.uint64(0xFF)).astype(np.uint8).tobytes())
            mark = np.array(marks, np.uint64)
            keys = pa.array(as_long(np.concatenate(bands)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(piece.first, len(piece)),
                    pa.array(sizes, pa.int64()),
                    pa.array(as_long(mark[:, 0])),
                    pa.array(as_long(mark[:, 1])),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(piece) + 1, dtype=np.int32) * BANDS), keys),
                    pa.array(sketches, pa.binary()),
                ],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "bands", "sketch"],
            )


def runs_of_rows(low: np.ndarray) -> np.ndarray:
    """One hash per band from its ROWS minima."""
    out = np.zeros(BANDS, np.uint64)
    for row in low.reshape(BANDS, ROWS).T:
        out = mix(out + row)
    return out


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether the set has an odd number of shingles in each of PARITIES parts, in numbers of 64 bits.

    Where two sets differ in a bit, they differ in a shingle of that part.
    """
    part = (shingles >> np.uint64(65 - PARITIES.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=PARITIES) & 1).astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(1)):
            found = list(shingle_sets(piece))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = pa.array(as_long(np.concatenate(found)))
            bits = np.concatenate([parities(s) for s in found])
            parity = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * (PARITIES // 64)), pa.array(bits))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, len(piece)), pa.ListArray.from_arrays(pa.array(ends), values), parity], ["class_id", "shingles", "parity"]
            )


def _similar(a: Column, b: Column) -> Column:
    """Whether 100 * intersection >= PERCENT * union holds for two sets."""
    both = F.size(F.array_intersect(a, b))
    near_sizes = 100 * F.least(F.size(a), F.size(b)) >= PERCENT * F.greatest(F.size(a), F.size(b))
    return near_sizes & (100 * both >= PERCENT * (F.size(a) + F.size(b) - both))


def _alike(a: Column, b: Column) -> Column:
    """Whether two signatures are close enough for the exact check: the share of equal minima, of which the lowest byte is kept."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BANDS * ROWS)), lambda i: F.substring(a, i, 1) == F.substring(b, i, 1)))
    return equal >= int((PERCENT / 100 - MARGIN) * BANDS * ROWS)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are runs without ASCII white space, A-Z in lower case. Two documents
    are linked when the shared part of their shingle sets is at least 75 percent
    of the union. component_id is the smallest id reachable over links, and the
    document with that id is kept. A text with one to four words is one shingle;
    null and empty texts have none, are linked with nothing and are kept. Rows
    without an id take no part in links: their component_id is null and they are
    kept. Rows that repeat an id belong to one component. An empty table gives
    an empty result.
    """
    docs = id_and_text(docs, id_col=id_col, text_col=text_col)
    signed = stored(
        docs.mapInArrow(_signed, "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>, sketch binary"), "signatures"
    )
    mark = ["mark_a", "mark_b", "n_shingles"]
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(*mark).agg(F.min_by(F.struct("doc_id", "bands", "sketch"), "doc_id").alias("first"))
        .select(*mark, F.col("first.doc_id").alias("class_id"), "first.bands", "first.sketch"),
        "classes",
    )
    links = _links(docs, classes)
    components = connected_components(links)
    named = classes.select(*mark, "class_id").join(components, F.col("class_id") == F.col("node"), "left").select(*mark, F.coalesce("component", "class_id").alias("component"))
    return signed.select("doc_id", *mark).join(named, mark, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce(F.when(F.col("n_shingles") > 0, F.col("doc_id") == F.col("component")), F.lit(True)).alias("kept"),
    )


def _links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links (a, b) between classes, enough to connect every component."""
    placed = classes.select("class_id", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("centre")).where("n > 1").select("bucket", "centre")
    placed = stored(placed.join(buckets, "bucket"), "buckets")

    sketches = classes.select("class_id", "sketch")
    pairs = placed.where("class_id != centre").select(F.col("class_id").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = stored(_by_sketch(pairs, sketches), "pairs")

    wanted = placed.select(F.col("class_id").alias("doc_id")).distinct()
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "class_id long, shingles array<long>, parity array<long>"), "shingles")
    links = stored(_confirmed(pairs, sets), "links")

    component = connected_components(links)
    label = F.coalesce("component", "class_id").alias("component")
    open_ = placed.select("bucket", "class_id").join(component, F.col("class_id") == F.col("node"), "left").select("bucket", "class_id", label)
    unsettled = open_.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("bucket")
    open_ = stored(open_.join(unsettled, "bucket"), "open-buckets")
    main = open_.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    # Of two components in a bucket, at most one is its largest: every pair between them has a class outside that one.
    open_ = open_.join(main, "bucket").groupBy("class_id", "component").agg(F.max(F.col("component") != F.col("main")).alias("outside"))
    between = stored(_by_sketch(_between_components(stored(open_, "open-classes"), sets), sketches), "pairs")
    return links.unionByName(_confirmed(between, sets))


def _between_components(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs (a, b) of `classes` (class_id, component, outside) that may be similar, differ in component and have one side outside.

    Of two similar sets, the larger one has a common shingle among its first
    (100 - PERCENT) percent and the smaller one among even fewer, in any order
    that both follow. What lies behind the last such shingle bounds how many more
    they can share. Members of one large group have most of these shingles in
    common, so sets whose parities differ too often are told apart in the join itself.
    """
    held = sets.join(classes, "class_id").select("class_id", "component", "outside", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = (
        held.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("shingle", "holders")
    )
    one = Window.partitionBy("class_id")
    first = held.join(shared, "shingle").withColumns({"own": F.col("n") - F.count(F.lit(1)).over(one), "rank": F.row_number().over(one.orderBy("holders", "shingle"))})
    first = first.withColumn("place", F.col("own") + F.col("rank"))
    first = first.where(F.col("place") <= F.expr(f"n - (n * {PERCENT} + 99) div 100 + 1"))
    parity = sets.select("class_id", F.size("shingles").alias("n"), "parity").distinct()
    first = first.join(parity, ["class_id", "n"])
    first = stored(first.withColumn("early", F.col("place") <= F.expr(f"n - (n * {2 * PERCENT} + {99 + PERCENT}) div {100 + PERCENT} + 1")), "first-shingles")

    larger = first.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("class_id", "component", "outside", "n", "rank", "place", "parity")))
    most = F.count(F.lit(1)) + F.least(F.col("n") - F.max("place"), F.col("n_b") - F.max("place_b"))
    # Shingles that only one component has are never shared, so a common one has at most the others before it.
    reach = F.least("rank", "rank_b") + F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
    enough = PERCENT * (F.col("n") + F.col("n_b"))
    differ = sum(F.bit_count(F.get("parity", i).bitwiseXOR(F.get("parity_b", i))) for i in range(PARITIES // 64))
    return (
        first.where("early")
        .join(larger, "shingle")
        .where((F.col("outside") | F.col("outside_b")) & (F.col("component") != F.col("component_b")))
        .where((F.struct("n", "class_id") < F.struct("n_b", "class_id_b")) & (100 * F.col("n") >= PERCENT * F.col("n_b")))
        .where((100 + PERCENT) * reach >= enough)
        .where((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("n") + F.col("n_b")))
        .groupBy(F.col("class_id").alias("a"), F.col("class_id_b").alias("b"), "n", "n_b")
        .agg(most.alias("most"))
        .where((100 + PERCENT) * F.col("most") >= enough)
        .select("a", "b")
    )


def _by_sketch(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose signatures agree well enough."""
    a = sketches.select(F.col("class_id").alias("a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(F.col("class_id").alias("b"), F.col("sketch").alias("sketch_b"))
    return pairs.join(a, "a").join(b, "b").where(_alike(F.col("sketch_a"), F.col("sketch_b"))).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar on their full sets."""
    a = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").where(_similar(F.col("set_a"), F.col("set_b"))).select("a", "b")
