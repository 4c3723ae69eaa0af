"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every term has a fixed sparse random index vector.  A term's context vector is the sum of
its neighbours' index vectors over all texts, so terms used alike get like vectors without
any matrix factorisation.  A word counts as three terms: itself, its shape (kinds of
characters, runs collapsed) and its ending; terms are hashed into a fixed number of rows, so
the table's size does not depend on the corpus.  A document is the mean of its words'
vectors.  A two-layer network turns that into a probability, sharpened or softened by one
temperature fitted on labelled documents kept out of its training.

A text without words has a zero vector and still gets a score.  Without labels of both kinds
every document scores the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.sampling import bounded_sample
from bazaarlytics.llm.words import TextBlock, hashed_words, mix, text_blocks
from bazaarlytics.sources.sinks import saved

ROWS = 1 << 14
DIMENSIONS = 32
VIEWS = 3
NONZEROS = 2
MAX_TRAINING_ROWS = 20_000

_U = np.uint64


def _kinds() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("0") : ord("9") + 1] = ord("0")
    table[ord("A") : ord("Z") + 1] = ord("A")
    table[ord("a") : ord("z") + 1] = ord("a")
    table[0x80:] = ord("a")
    return table


_KIND = _kinds()


def word_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of each word's three terms, and the texts' bounds."""
    words = hashed_words(block, lower=True)
    ending = block.hashes(np.maximum(words.start, words.end - 3), words.end)
    kind = _KIND[block.data]
    turn = np.ones(len(kind), bool)
    turn[1:] = kind[1:] != kind[:-1]
    turn[words.start] = True
    place = np.r_[0, np.cumsum(turn)]
    shape = TextBlock(0, kind[turn], block.bounds).hashes(place[words.start], place[words.end])
    terms = np.stack([words.hash, mix(shape + _U(1)), mix(ending + _U(2))], 1)
    return (terms % _U(ROWS)).astype(np.int64), words.bounds


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of each row's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (ROWS, NONZEROS)), random.choice([-1.0, 1.0], (ROWS, NONZEROS))


def context_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors of all terms, from every pair of neighbouring words of all texts."""
    columns = [f"d{k}" for k in range(DIMENSIONS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        total = np.zeros(ROWS * DIMENSIONS)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                terms, bounds = word_terms(block)
                same = np.ones(max(len(terms) - 1, 0), bool)
                inner = bounds[(bounds > 0) & (bounds < len(terms))]
                same[inner - 1] = False
                left, right = terms[:-1][same], terms[1:][same]
                for own, other in ((left, right), (right, left)):
                    for view in range(VIEWS):
                        near = other[:, view]
                        for k in range(NONZEROS):
                            total += np.bincount(own[:, view] * DIMENSIONS + places[near, k], signs[near, k], len(total))
        table = total.reshape(ROWS, DIMENSIONS).astype(np.int64)
        used = np.flatnonzero(table.any(1))
        yield pa.record_batch([pa.array(used), *(pa.array(table[used, k]) for k in range(DIMENSIONS))], ["row", *columns])

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "row long, " + ", ".join(f"{c} long" for c in columns))
    summed = counted.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    table = np.zeros((ROWS, DIMENSIONS), np.float32)
    table[summed["row"].to_numpy()] = np.stack([summed[c].to_numpy() for c in columns], 1)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def document_vectors(docs: DataFrame, table: np.ndarray, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The mean vector of each text's words, as float32 values: the id column and vector."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                terms, bounds = word_terms(block)
                out = np.zeros((block.n_texts, VIEWS * DIMENSIONS), np.float32)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    for view in range(VIEWS):
                        sums = np.add.reduceat(shared.value[terms[:, view]], bounds[filled])
                        out[filled, view * DIMENSIONS : (view + 1) * DIMENSIONS] = sums / np.diff(bounds)[filled, None]
                yield pa.record_batch([batch.column(0).slice(block.first_row, block.n_texts), pa.array([v.tobytes() for v in out], pa.binary())], [id_column, "vector"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text).cast("string").alias("text")).mapInArrow(pool, f"{id_column} {kind}, vector binary")


@dataclass
class Network:
    """Two layers, standardised inputs, and a temperature on the output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    @classmethod
    def constant(cls, width: int, share: float) -> "Network":
        logit = np.log(share + 1e-6) - np.log(1 - share + 1e-6)
        return cls(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array([logit])])

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 1) -> "Network":
        """Adam on the log loss with weight decay; every fifth row fits only the temperature."""
        if len(set(y)) < 2:
            return cls.constant(x.shape[1], float(y.mean()) if len(y) else 0.5)
        random = np.random.default_rng(seed)
        aside = random.permutation(len(y)) % 5 == 0
        net = cls(x[~aside].mean(0), x[~aside].std(0) + 1e-4)
        net.weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        inputs, labels = (x[~aside] - net.centre) / net.scale, y[~aside].astype(float)
        first, second, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 128)):
                w1, b1, w2, b2 = net.weights
                inner = np.maximum(inputs[rows] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2[0], -30, 30))) - labels[rows]) / len(rows)
                back = np.outer(error, w2) * (inner > 0)
                slopes = [inputs[rows].T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                step += 1
                for k, slope in enumerate(slopes):
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope**2 - second[k])
                    net.weights[k] = net.weights[k] - 2e-3 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if len(set(y[aside])) == 2:
            logits = net.logits(x[aside])
            loss = lambda t: np.logaddexp(0, np.where(y[aside] == 1, -1, 1) * logits / t).mean()
            net.temperature = float(min(np.geomspace(0.25, 16, 61), key=loss))
        return net


def score_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Learn from ``labels`` (the id column and a 0/1 label) and score every document.

    Returns a row per document: its id and score, the probability of label 1.  At most
    ``max_training_rows`` labels are learnt from; the word vectors always come from all texts.
    """
    vectors = saved(document_vectors(docs, context_vectors(docs, text), id_column, text))
    known = bounded_sample(labels.toDF(id_column, "label").dropna(), id_column, max_training_rows)
    sample = vectors.join(known, id_column).dropDuplicates([id_column]).select("label", "vector").toArrow().sort_by([("vector", "ascending"), ("label", "ascending")])
    width = VIEWS * DIMENSIONS
    x = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(-1, width).astype(float)
    net = docs.sparkSession.sparkContext.broadcast(Network.fit(x, sample["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(-1, width)
            yield pa.record_batch([batch.column(0), pa.array(net.value.probabilities(x.astype(float)).reshape(-1))], [id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    return vectors.mapInArrow(score, f"{id_column} {kind}, score double")
