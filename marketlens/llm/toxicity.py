"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Most toxic texts carry no label, so texts without one can't serve as clean
examples.  Non-negative positive-unlabelled learning (Kiryo et al., NIPS 2017)
estimates the risk on clean texts from the unlabelled ones instead, less the
share that the class prior says is toxic, and never lets that estimate fall
below zero.

Features are words and their beginnings, which catch inflected and compound
forms.  Spark counts them over all texts; those that make a text likelier toxic
than not are kept, by the same prior-corrected estimate.  The classifier is
linear.  numpy trains it on a sample, whose risk and slope are corrected by those
that Spark sums over all unlabelled texts (Jordan, Lee and Yang, 2019).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import hashed_sample, in_fold, stored, table

#: Bounds of the labelled examples and of the number of features.
TOXIC_EXAMPLES, FEATURES = 10_000, 2_000
#: Unlabelled texts that stand for all between two sums over all, and how often these are taken.
STAND_INS, CORRECTIONS = 20_000, 2
#: Training steps in all; many more fit the examples too closely.
STEPS = 800
#: A feature must occur in at least so many toxic examples.
MIN_EXAMPLES = 3
#: Lengths of word beginnings, in bytes of UTF-8.
BEGINNINGS = (4, 5, 6)
THRESHOLD = 0.7
#: Words whose features a task remembers.
_REMEMBERED = 200_000
_BLANKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words_of(text: str | None) -> set[bytes]:
    """The distinct lower-case words of a text; ASCII punctuation separates words."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_BLANKS).split())


def features_of(words: set[bytes]) -> set[bytes]:
    """The words, each closed by a blank, and the beginnings of longer ones."""
    return {w + b" " for w in words} | {w[:n] for n in BEGINNINGS for w in words if len(w) >= n}


class Numbering:
    """Finds the numbered features of texts; what a word contributes is worked out once."""

    def __init__(self, features: Iterable[bytes]):
        self.number = {f: i for i, f in enumerate(features)}
        self.seen: dict[bytes, list[int]] = {}

    def __call__(self, text: str | None) -> list[int]:
        if len(self.seen) > _REMEMBERED:
            self.seen.clear()
        found: set[int] = set()
        for word in words_of(text):
            places = self.seen.get(word)
            if places is None:
                places = self.seen[word] = [self.number[f] for f in features_of({word}) if f in self.number]
            if places:
                found.update(places)
        return sorted(found)


class Classifier:
    """A weight per feature; without toxic examples nothing is toxic."""

    def __init__(self, weights: dict[bytes, float] | None = None, bias: float = -np.inf):
        self.weights, self.bias = weights or {}, bias
        self.numbers, self.values = Numbering(self.weights), list(self.weights.values())

    def score(self, text: str | None) -> float:
        """The probability, 0 to 1, that a text is toxic."""
        logit = self.bias + sum(self.values[i] for i in self.numbers(text))
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50)))) if np.isfinite(logit) else 0.0


class Texts:
    """The feature numbers of texts, laid out for sums over all of them."""

    def __init__(self, docs: Iterable[np.ndarray]):
        docs = list(docs)
        self.count = len(docs)
        self.columns = np.concatenate([*docs, np.array([], dtype=np.int64)]).astype(np.int64)
        self.rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])

    def clean_sums(self, value: np.ndarray) -> np.ndarray:
        """Slopes of the logistic loss that the label "clean" has on these texts, by weight, then by bias, then the loss."""
        logit = np.bincount(self.rows, weights=value[self.columns], minlength=self.count) + value[-1]
        chance = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        slopes = np.bincount(self.columns, weights=chance[self.rows], minlength=len(value) - 1)
        return np.concatenate([slopes, [chance.sum(), np.logaddexp(0, logit).sum()]])


def train_nnpu(docs: list[np.ndarray], toxic: np.ndarray, prior: float, words: int, steps: int = STEPS,
               rate: float = 0.1, decay: float = 1e-4, start: np.ndarray | None = None,
               everyone: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk.

    ``docs`` holds the feature numbers of each text, ``toxic`` whether it is a
    confirmed example (else unlabelled); ``prior`` is the share of toxic texts.
    ``everyone`` holds the means of :meth:`Texts.clean_sums` over all unlabelled
    texts at the weights ``start``.  By how much those of ``docs`` differ there is
    made up for in every step.
    """
    examples, others = (Texts(d for d, t in zip(docs, toxic) if t == kind) for kind in (True, False))
    held = np.append(np.bincount(examples.columns, minlength=words), examples.count) / examples.count
    value = np.append(np.zeros(words), np.log(prior / (1 - prior))) if start is None else start.copy()
    missed = 0 if everyone is None else everyone - others.clean_sums(value) / max(1, others.count)
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        known = examples.clean_sums(value) / examples.count
        clean = others.clean_sums(value) / max(1, others.count) + missed - prior * known
        # The loss of the label "toxic" has the slope of the other one less what the texts hold.
        gradient = prior * (known[:-1] - held) + clean[:-1] if clean[-1] >= 0 else -clean[:-1]
        gradient[:-1] += decay * value[:-1]
        mean += 0.1 * (gradient - mean)
        spread += 0.001 * (gradient ** 2 - spread)
        value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return value[:-1], float(value[-1])


def _sums(docs: DataFrame, size: int, add: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum of ``add`` over all batches of ``docs``; each task sends one vector of ``size`` numbers."""
    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size)
        for batch in batches:
            held += add(batch)
        used = np.flatnonzero(held)
        yield pd.DataFrame({"place": used, "n": held[used]})

    rows = docs.mapInPandas(total, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size)
    out[rows["place"].to_numpy(np.int64)] = rows["n"]
    return out


def texts_with_features(docs: DataFrame, features: list[bytes]) -> np.ndarray:
    """In how many of ``docs(text)`` each feature occurs, and the number of texts behind."""
    shared = docs.sparkSession.sparkContext.broadcast(Numbering(features))

    def add(batch: pd.DataFrame) -> np.ndarray:
        held = np.zeros(len(features) + 1)
        for text in batch["text"]:
            held[shared.value(text)] += 1
        held[-1] = len(batch)
        return held

    return _sums(docs.select("text"), len(features) + 1, add)


def clean_means(encoded: DataFrame, value: np.ndarray) -> np.ndarray:
    """The means of :meth:`Texts.clean_sums` over all of ``encoded(numbers)``."""
    sums = _sums(encoded.select("numbers"), len(value) + 2, lambda batch: np.append(
        Texts(batch["numbers"]).clean_sums(value), len(batch)))
    return sums[:-1] / max(1, sums[-1])


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Learn from ``docs(doc_id, text)`` and the rows of ``labels(doc_id, toxic)`` with toxic = 1.

    Rows with another label count as unlabelled, like texts without any; labels
    are read for the class prior too.  At most about TOXIC_EXAMPLES labelled texts
    are used, chosen by a hash of doc_id, and all unlabelled ones.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    known = labels.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")).first()
    if not known["toxic"]:
        return Classifier()
    prior = min(max(known["toxic"] / known["n"], 1e-3), 0.9)
    confirmed = hashed_sample(labels.where("toxic = 1").select("doc_id"), "doc_id", TOXIC_EXAMPLES, 1).distinct()

    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features_of(words_of(t))) for t in texts], dtype=object)

    examples = stored(docs.select("doc_id", "text").join(F.broadcast(confirmed), "doc_id").select(
        words("text").alias("words")), "toxic-examples")
    toxic = examples.count()
    if not toxic:
        return Classifier()
    found = examples.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= MIN_EXAMPLES).orderBy("word").toPandas()

    # All texts are the unlabelled ones: confirmed examples are among them as well.
    counts = texts_with_features(docs, [bytes(w) for w in found["word"]])
    inside, outside = found["n"].to_numpy() / toxic, (counts[:-1] + 1) / (counts[-1] + 1)
    best = np.argsort(-inside * np.log(inside / outside), kind="stable")
    features = [bytes(found["word"][i]) for i in best if prior * inside[i] / outside[i] > 0.5][:FEATURES]
    shared = docs.sparkSession.sparkContext.broadcast(Numbering(features))

    @F.pandas_udf("array<int>")
    def numbers(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value(t) for t in texts], dtype=object)

    @F.pandas_udf("array<int>")
    def numbers_of_words(found: pd.Series) -> pd.Series:
        number = shared.value.number
        return pd.Series([[number[w] for w in map(bytes, ws) if w in number] for ws in found], dtype=object)

    encoded = stored(docs.select("doc_id", numbers("text").alias("numbers")), "unlabelled")
    sides = [[np.array(r["numbers"], dtype=np.int64) for r in side.select("numbers").collect()] for side in (
        examples.select(numbers_of_words("words").alias("numbers")), hashed_sample(encoded, "doc_id", STAND_INS, 2))]
    sample, is_toxic = sides[0] + sides[1], np.repeat([True, False], [len(s) for s in sides])
    steps = STEPS // (CORRECTIONS + 1)
    weights, bias = train_nnpu(sample, is_toxic, prior, len(features), steps)
    for _ in range(CORRECTIONS):
        value = np.append(weights, bias)
        weights, bias = train_nnpu(sample, is_toxic, prior, len(features), steps, start=value, everyone=clean_means(encoded, value))
    return Classifier(dict(zip(features, weights.tolist())), bias)


def toxicity(spark: SparkSession, classifier: Classifier, text: str = "text") -> Column:
    """The toxicity score of a text column; NULL and empty texts get the score of a text without words."""
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(F.col(text))


def documents_by_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents; a third of them is held out of the training."""
    docs, held_out = table(spark, location, "documents"), in_fold("doc_id", 3, 1)
    classifier = fit(docs.where(~held_out), table(spark, location, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, classifier).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
