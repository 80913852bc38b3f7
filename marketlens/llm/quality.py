"""Text quality from random-indexing word vectors and a small neural network.

Random indexing (Kanerva et al., 2000) gives every word a fixed sparse random
vector; a word's meaning vector is the sum of the random vectors of the words
around it, over the whole corpus.  Sums add up across partitions in any order,
and words share a fixed number of rows by hash, so the table stays small
however large the vocabulary grows.

Each text is read as two sequences: its words, and the shapes of its pieces
(case, digits, punctuation).  Their pooled vectors feed a two-layer network,
trained in numpy on a bounded sample of labelled texts; a temperature fitted on
texts kept aside turns its output into probabilities.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, hashed_sample, in_fold, table

#: Rows for words and for shapes, vector length, non-zero entries of a random vector, neighbours on each side.
WORD_ROWS, SHAPE_ROWS, LENGTH, ENTRIES, REACH = 8_192, 512, 32, 2, 2
ROWS = WORD_ROWS + SHAPE_ROWS
#: Bound of the training sample.
EXAMPLES = 20_000
THRESHOLD = 0.7
#: Distinct pieces of text a process remembers before it starts afresh: bounds memory, not results.
REMEMBERED = 500_000
_REPEAT = crc32(b"the piece before, again") % WORD_ROWS
_PACK = struct.Struct("<HH").pack
_KINDS = [(re.compile(p), r) for p, r in ((r"[^\W\d_a-zß-öø-ÿ]+", "A"), (r"[^\W\d_A]+", "a"), (r"\d+", "0"),
                                           (r"(.)\1+", r"\1\1"))]


def _rows_of(piece: str) -> bytes:
    """Two 16-bit integers: the rows of a piece's word (lower case, without punctuation at its ends) and of its shape."""
    shape = piece
    for pattern, sign in _KINDS:
        shape = pattern.sub(sign, shape)
    word = piece.lower().strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    return _PACK(crc32(word.encode("utf-8", "replace")) % WORD_ROWS,
                 WORD_ROWS + crc32(shape.encode("utf-8", "replace")) % SHAPE_ROWS)


_PIECES = Remembered(_rows_of, REMEMBERED)


def text_rows(text: str | None) -> np.ndarray:
    """For each piece between white space: word row and shape row.  A piece that repeats the one before has a row of its own."""
    packed = b"".join(map(_PIECES.__getitem__, (text or "").split()))
    found = np.frombuffer(packed, "<u2").astype(np.int64).reshape(-1, 2)
    again = np.flatnonzero((found[1:] == found[:-1]).all(axis=1)) + 1
    found[again, 0] = _REPEAT
    return found


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of each row's random vector; one more row, all zero, stands between texts."""
    rng = np.random.default_rng(20)
    signs = rng.choice([-1.0, 1.0], (ROWS + 1, ENTRIES))
    signs[ROWS] = 0
    return rng.integers(0, LENGTH, (ROWS + 1, ENTRIES)), signs


def context_sums(texts, positions: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The sums of the random vectors around every word and shape of the texts, flat."""
    gap = np.full(2 * REACH, ROWS)
    rows = np.concatenate([part for text in texts for part in (text_rows(text).reshape(-1), gap)])
    total = np.zeros((ROWS + 1) * LENGTH)
    for step in range(1, 2 * REACH + 1):
        left, right = rows[:-step], rows[step:]
        for middle, near in ((left, right), (right, left)):
            cells = middle[:, None] * LENGTH + positions[near]
            total += np.bincount(cells.reshape(-1), weights=signs[near].reshape(-1), minlength=total.size)
    return total


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The meaning vector of every row, from all texts of ``docs(text)``, scaled to length one."""
    names = [f"v{i}" for i in range(LENGTH)]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, vectors = np.zeros((ROWS + 1) * LENGTH), _random_vectors()
        for batch in batches:
            for at in range(0, len(batch), 500):
                total += context_sums(batch["text"].iloc[at:at + 500], *vectors)
        found = total.reshape(-1, LENGTH)[:ROWS]
        used = np.flatnonzero(found.any(axis=1))
        yield pd.DataFrame(found[used].astype(np.int64), columns=names).assign(row=used)

    parts = docs.select("text").mapInPandas(sums, ", ".join(f"{n} long" for n in names) + ", row long")
    table_ = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toPandas()  # at most ROWS rows
    out = np.zeros((ROWS, LENGTH), dtype=np.float32)
    values = table_[names].to_numpy(np.float64)
    out[table_["row"].to_numpy(np.int64)] = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-9)
    return out


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The mean vectors of a text's words and shapes, side by side; zeros for a text without any."""
    rows = text_rows(text)
    if not len(rows):
        return np.zeros(2 * LENGTH, dtype=np.float32)
    return np.concatenate([vectors[rows[:, 0]].mean(axis=0), vectors[rows[:, 1]].mean(axis=0)])


@dataclass
class Network:
    """Two layers; ``scale`` holds the mean and spread that inputs are brought to."""
    scale: tuple[np.ndarray, np.ndarray]
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        inputs = (inputs - self.scale[0]) / self.scale[1]
        hidden = np.tanh(inputs @ self.first[:-1] + self.first[-1])
        return hidden @ self.second[:-1] + self.second[-1]

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -50, 50)))


def _loss(logits: np.ndarray, good: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - good * logits))


def train(inputs: np.ndarray, good: np.ndarray, hidden: int = 24, steps: int = 600, rate: float = 0.01,
          decay: float = 1e-4) -> Network:
    """Train on four fifths of the examples and fit the temperature on the rest."""
    rng = np.random.default_rng(21)
    order = rng.permutation(len(good))
    aside, used = order[:len(good) // 5], order[len(good) // 5:]
    x, y = inputs[used].astype(np.float64), good[used].astype(np.float64)
    model = Network((x.mean(axis=0), x.std(axis=0) + 1e-3), rng.normal(0, x.shape[1] ** -0.5, (x.shape[1] + 1, hidden)),
                    rng.normal(0, hidden ** -0.5, hidden + 1))
    x = (x - model.scale[0]) / model.scale[1]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.first, model.second)]
    for step in range(1, steps + 1):
        part = rng.integers(0, len(y), min(len(y), 1024))
        a, t = x[part], y[part]
        h = np.tanh(a @ model.first[:-1] + model.first[-1])
        error = (1 / (1 + np.exp(-np.clip(h @ model.second[:-1] + model.second[-1], -50, 50))) - t) / len(t)
        back = error[:, None] * model.second[:-1] * (1 - h ** 2)
        gradients = np.vstack([a.T @ back, back.sum(axis=0)]), np.append(h.T @ error, error.sum())
        for weights, gradient, (mean, spread) in zip((model.first, model.second), gradients, moments):
            gradient = gradient + decay * weights
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient ** 2 - spread)
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        logits = model.logits(inputs[aside])
        model.temperature = min((0.25 * 1.15 ** k for k in range(24)), key=lambda t: _loss(logits / t, good[aside]))
    return model


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network | float]:
    """Word vectors from all of ``docs(doc_id, text)``, and a network from the ``labels(doc_id, quality)`` of some.

    At most about EXAMPLES labelled texts are used, chosen by a hash of
    doc_id.  Where the labels are all alike, their mean stands in for the network
    (0.5 without labels).
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    labels = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")

    @F.pandas_udf("array<float>")
    def inputs(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(t, shared.value) for t in texts], dtype=object)

    chosen = hashed_sample(labels, "doc_id", EXAMPLES, 3).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", inputs("text").alias("x")).collect()
    good = np.array([r["quality"] for r in rows])
    if len(set(good.tolist())) < 2:
        return vectors, float(good.mean()) if len(good) else 0.5
    return vectors, train(np.array([r["x"] for r in rows]), good)


def quality(spark: SparkSession, model: tuple[np.ndarray, Network | float], text: str = "text") -> Column:
    """The probability that a text is good; NULL and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        vectors, network = shared.value
        if isinstance(network, float):
            return pd.Series(np.full(len(texts), network))
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(network.scores(np.stack([pooled(t, vectors) for t in texts])))

    return score(F.col(text))


def documents_by_quality(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents; the labels of a quarter of them are held out of the training."""
    docs, held_out = table(spark, location, "documents"), in_fold("doc_id", 4, 2)
    model = fit(docs, table(spark, location, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality(spark, model).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
