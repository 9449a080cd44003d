"""Quality classifier: pooled word vectors and a small neural network.

Word vectors come from random indexing over the labelled sample. A document is
the mean of its word vectors; a network with one hidden layer turns it into a
probability, and a temperature fitted on rows that training did not use makes
the probabilities match the observed shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import id_and_text, stored
from tarmac.llm.word_vectors import SIZE, learn_vectors, pooled

SAMPLE = 20_000  # labelled documents that training reads at most, about
HIDDEN = 32


@dataclass
class QualityModel:
    """Word vectors, scaling, the two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, documents: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((documents - self.mean) / self.spread @ w1 + b1) @ w2 + b2[0]

    def probability(self, documents: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(documents) / self.temperature)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_layers(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 256, rate: float = 0.01) -> tuple[np.ndarray, ...]:
    """Weights and biases of both layers, by Adam on the log loss."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            rows = order[at : at + batch]
            hidden = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (sigmoid(hidden @ layers[2] + layers[3][0]) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            step += 1
            for k, g in enumerate((x[rows].T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                layers[k] = layers[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss."""
    options = np.geomspace(0.25, 8, 60)
    loss = [-np.mean(np.log(np.where(y == 1, p := sigmoid(logits / t), 1 - p) + 1e-9)) for t in options]
    return float(options[int(np.argmin(loss))])


def train(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from rows (doc_id, text, label) with label 0 or 1; null labels are left out.

    About `sample` rows are read, chosen by a hash of their id; their vectors of
    32 numbers are gathered to fit the network. A fifth of them calibrates. Without
    rows of both labels every score is the share of label 1 (one half without rows).
    """
    labelled = labelled.where("label is not null")
    share = min(1.0, sample / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = stored(chosen.select(F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(5)).alias("fold"), F.col("label").cast("int").alias("label"), "text"), "labelled")
    vectors = learn_vectors(chosen.select("text"))
    shared = chosen.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x, _ in pooled(batch.column(2), shared.value):
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(at, len(x)) for i in (0, 1)), pa.array([r.tobytes() for r in x])], ["fold", "label", "x"])

    table = chosen.mapInArrow(pool, "fold long, label int, x binary").toArrow()
    rows = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, SIZE).astype(float)
    y, hold = table["label"].to_numpy().astype(float), table["fold"].to_numpy() == 0
    order = np.lexsort((*rows.T[:4], y))  # the same model whatever order the rows arrived in
    rows, y, hold = rows[order], y[order], hold[order]
    if len(set(y)) < 2:
        p = float(y.mean()) if len(y) else 0.5
        even = np.array([np.log((p + 1e-6) / (1 - p + 1e-6))])
        return QualityModel(vectors, np.zeros(SIZE), np.ones(SIZE), (np.zeros((SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), even), 1.0)
    fits = ~hold if len(set(y[~hold])) == 2 and hold.any() else np.ones(len(y), bool)
    mean, spread = rows[fits].mean(0), rows[fits].std(0) + 1e-3
    model = QualityModel(vectors, mean, spread, fit_layers((rows[fits] - mean) / spread, y[fits]), 1.0)
    model.temperature = fit_temperature(model.logits(rows[hold]), y[hold]) if hold.any() else 1.0
    return model


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id and score, the probability of label 1.

    Null and empty texts have the score of a text without words. Ids and
    repeated rows are passed on as they are; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x, _ in pooled(batch.column(1), shared.value.vectors):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(x)), pa.array(shared.value.probability(x))], ["doc_id", "score"])

    return id_and_text(docs, id_col=id_col, text_col=text_col).mapInArrow(run, "doc_id long, score double")
