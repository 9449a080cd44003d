"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The cells' token totals
are raked: scaled to each target marginal in turn until all three hold. A
document's chance to be sampled follows from its cell's weight, calibrated so
that the expected number of tokens meets the budget.

Only cells that hold documents are kept, as a table, so every value of every kind
has a marginal of its own however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.llm.tables import id_and_text, stored
from tarmac.llm.word_vectors import SIZE, index_vectors, pooled, unit

TOPICS = 8
STEPS = 1 << 20  # vectors are summed as whole numbers of 1 / STEPS, so that sums do not depend on their order
OTHER = "(other)"
EVENNESS = 0.5  # default targets are shares to this power: 1 keeps them, 0 makes them equal
CLOSE = 1e-4  # how far a raked share may be from its target
STRIDE = 1.5  # over-relaxation of raking: corrections to this power settle in a quarter of the rounds
PATIENCE = 5  # rounds without a better result after which targets count as contradictory
KEEP = 0.5  # default token budget as a part of the input


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def topic_centres(vectors: DataFrame, topics: int = TOPICS, gain: float = 1e-3) -> np.ndarray:
    """Centres of spherical k-means on all unit vectors of the column x.

    Ends when a round raises the vectors' total likeness to their centres by no more
    than the part `gain`; with 0 the centres are a fixed point.
    """
    marked = vectors.select("x", F.xxhash64("x").alias("mark"))
    first = [r[0] for r in marked.select("mark").distinct().orderBy("mark").limit(topics).collect()]
    if not first:
        return np.ones((1, SIZE), np.float32)
    centres = np.array([r["x"] for r in marked.where(F.col("mark").isin(first)).dropDuplicates(["mark"]).orderBy("mark").collect()], np.float32)

    def sums(centres: np.ndarray) -> DataFrame:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, used = np.zeros(centres.shape, np.int64), np.zeros(len(centres), bool)
            for batch in batches:
                x = _rows(batch.column(0))
                nearest = (x @ centres.T).argmax(1)
                for k in np.unique(nearest):
                    total[k] += np.rint(x[nearest == k] * STEPS).astype(np.int64).sum(0)
                    used[k] = True
            centre, place = np.nonzero(np.broadcast_to(used[:, None], total.shape))
            yield pa.RecordBatch.from_pydict({"centre": centre, "place": place, "total": total[centre, place]})

        return vectors.select("x").mapInArrow(partial, "centre long, place long, total long").groupBy("centre", "place").agg(F.sum("total").alias("total"))

    likeness, last = 0.0, -1.0
    while likeness > last * (1 + gain):
        found, last = sums(centres).toArrow(), likeness
        at, moved = (found["centre"].to_numpy(), found["place"].to_numpy()), centres.astype(float)
        moved[at] = found["total"].to_numpy() / STEPS
        likeness = float(np.linalg.norm(moved[np.unique(at[0])], axis=1).sum())
        centres = unit(moved).astype(np.float32)
    return centres


def _weighted(cells: DataFrame, margins: Mapping[str, DataFrame]) -> DataFrame:
    """`cells` with the product of their values' factors as weight."""
    for k, margin in margins.items():
        cells = cells.join(margin.select(k, F.col("factor").alias(f"{k}_factor")), k)
    weight = F.lit(1.0)
    for k in margins:
        weight = weight * F.col(f"{k}_factor")
    return cells.withColumn("weight", weight).drop(*(f"{k}_factor" for k in margins))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], close: float = CLOSE) -> tuple[DataFrame, float]:
    """`cells` with a weight such that the sums of share * weight meet every target, and the largest miss that was left.

    `cells` has a column `share` and one for each key of `targets`, whose tables
    (key, aim) hold every value once. Ends when the largest miss of a round is below
    `close`, or has not fallen for some rounds: where empty cells make the targets
    impossible together, more rounds would not bring them closer.
    """
    margins, off = {k: t.select(k, "aim", F.lit(1.0).alias("factor")) for k, t in targets.items()}, float("inf")
    for stride in (STRIDE, 1.0):  # long strides do not settle when targets contradict each other, plain ones do
        best, idle = float("inf"), 0
        while off >= close and idle < PATIENCE:
            off = 0.0
            for k in margins:
                rest = _weighted(cells, {j: m for j, m in margins.items() if j != k}).groupBy(k).agg(F.sum(F.col("share") * F.col("weight")).alias("rest"))
                miss, now = Observation(), F.col("factor") * F.col("rest")
                joined = rest.join(margins[k], k).observe(miss, F.max(F.abs(now - F.col("aim"))).alias("most"))
                better = F.when(now > 0, F.col("factor") * F.pow(F.col("aim") / now, F.lit(stride))).otherwise(0.0)
                margins[k] = stored(joined.select(k, "aim", better.alias("factor")), "margin")
                off = max(off, miss.get["most"] or 0.0)
            idle = 0 if off < 0.99 * best else idle + 1
            best = min(best, off)
    return _weighted(cells, margins), off


def calibrated(cells: DataFrame, budget: float) -> float:
    """The scale at which min(1, scale * weight) of all tokens `n` meets the budget, or comes closest.

    Each step solves for the cells below 1 and finds more that reach it, so the scale only grows.
    """
    scale = 0.0
    while True:
        full = F.col("weight") * scale >= 1
        whole, part, least = cells.where("weight > 0 and n > 0").agg(
            F.sum(F.when(full, F.col("n")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight") * F.col("n"))), F.min("weight")
        ).first()
        if not part:
            return scale if least is None else max(scale, 1 / least)
        better = (budget - whole) / part
        if better <= scale * (1 + 1e-9):
            return scale
        scale = better


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    keep: float = KEEP,
    source_col: str = "source",
    lang_col: str = "lang",
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of `docs`: doc_id, source, lang, topic, n_tokens, weight, probability, sampled, largest_miss.

    `targets` gives target shares by value for "source", "lang" or "topic";
    where it names none, they are the present shares to the power 0.5, which
    lifts rare values. `keep` is the token budget as a part of the input. Tokens
    are counted as runs of one kind of character. Nulls count as "(other)"; a
    target for "(other)" holds for all values that the targets do not name.
    largest_miss, the same in every row, is the largest difference between a target
    share and the share reached: about 0 unless the targets contradict each other.

    The choice depends on the id and the seed alone, so repeated ids stay or go
    together when their cell is the same. Texts without tokens add nothing to
    the budget and get the probability of their cell; a cell that has no tokens
    at all is left out. Rows without an id are sampled as one. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs, F.col(source_col).cast("string").alias("source"), F.col(lang_col).cast("string").alias("lang"), id_col=id_col, text_col=text_col)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = index_vectors()
        for batch in batches:
            for at, x, count in pooled(batch.column(1), vectors):
                held = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * SIZE), pa.array(unit(x).astype(np.float32).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(at, len(x)) for i in (0, 2, 3)), pa.array(count.astype(np.int64)), held], ["doc_id", "source", "lang", "n_tokens", "x"]
                )

    vectors = stored(docs.mapInArrow(pool, "doc_id long, source string, lang string, n_tokens long, x array<float>"), "text-vectors")
    centres = topic_centres(vectors.where("n_tokens > 0"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = (_rows(batch.column(4)) @ centres.T).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([str(t) for t in topic], pa.string()), batch.column(3)], ["doc_id", "source", "lang", "topic", "n_tokens"])

    rows = stored(vectors.mapInArrow(placed, "doc_id long, source string, lang string, topic string, n_tokens long"), "mixture")
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    kinds = ("source", "lang", "topic")
    wanted = {k: dict((targets or {}).get(k, {})) for k in kinds}
    for k in kinds:
        value = F.when(F.col(k).isin(list(wanted[k])), F.col(k)) if OTHER in wanted[k] else F.col(k)
        rows = rows.withColumn(f"{k}_cell", F.coalesce(value, F.lit(OTHER)))
    names = [f"{k}_cell" for k in kinds]
    cells = stored(rows.groupBy(*names).agg(F.sum("n_tokens").alias("n")).withColumn("share", F.col("n") / F.lit(float(max(total, 1)))), "cells")

    aims = {}
    for k, name in zip(kinds, names, strict=True):
        aim = cells.groupBy(name).agg(F.pow(F.sum("share"), F.lit(EVENNESS)).alias("aim"))
        if wanted[k]:
            given = spark.createDataFrame([(v, float(x)) for v, x in wanted[k].items()], f"{name} string, given double")
            aim = aim.join(F.broadcast(given), name, "left").select(name, F.coalesce("given", F.lit(0.0)).alias("aim"))
        aim = stored(aim, "aims")
        aims[name] = aim.withColumn("aim", F.col("aim") / F.lit(max(aim.agg(F.sum("aim")).first()[0] or 0.0, 1e-12)))

    raked, miss = rake(cells, aims)
    chances = stored(raked.select(*names, "n", F.when(F.col("n") > 0, F.col("weight")).otherwise(0.0).alias("weight")), "chances")
    chances = chances.select(*names, "weight", F.least(F.lit(1.0), F.col("weight") * calibrated(chances, keep * total)).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(chances, names).select("doc_id", *kinds, "n_tokens", "weight", "probability", (draw < F.col("probability")).alias("sampled"), F.lit(miss).alias("largest_miss"))
