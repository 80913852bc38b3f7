"""A hidden Markov language model over words.

A latent state runs along the text and chooses among frequent words and, for
the rest, among classes of words with the same ending; a rare word's share of
its class comes from its count in the whole corpus, with one place left for
words never seen.  Texts are a stream: the end of a text has a state of its own,
so every text starts afresh behind it.

Baum-Welch training runs on Spark: each partition adds up its expected counts,
Spark sums them, and the driver holds only the model.  Scores are exact sequence
likelihoods from the scaled forward recursion over whole texts.
"""

from __future__ import annotations

import secrets
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import in_fold, stored, table

#: Latent states (the first emits only ends of texts), words with an emission of their own, and classes for the others.
STATES, WORDS, CLASSES = 12, 8_192, 256
#: Words whose counts are sent to every task; the counts of all others are joined.
COUNTED_WORDS = 100_000
PASSES = 5
#: Symbols in a training sequence; texts are cut at these places in training only.
SEQUENCE = 128
_SMALL = 1e-3


def words_of(text: str | None) -> list[bytes]:
    """A-Z lower-cased, split at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def ending_class(word: bytes) -> int:
    return crc32(word[-3:]) % CLASSES


@dataclass
class Vocabulary:
    """Corpus totals and the counts of frequent words."""
    tokens: int
    distinct: int
    places: dict[bytes, int]  # frequent words, most frequent first
    counts: np.ndarray        # by place, then for the end of texts and for words not listed
    symbols: np.ndarray       # by place: own emission, or that of the word's class
    own: int                  # words with an emission of their own
    class_logs: np.ndarray    # per class, log10 of its words' counts and distinct words, plus one

    @property
    def end(self) -> int:
        return self.own + CLASSES

    def encode(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Places (-1: not listed) and symbols of the words of all texts in a row, an end (place -2) behind each."""
        places, found = self.places, []
        for text in texts:
            found += [places.get(w, -1) for w in text]
            found.append(-2)
        found = np.array(found, dtype=np.int64)
        symbols = self.symbols[found].astype(np.uint16)
        others = np.flatnonzero(found == -1)
        if len(others):
            words = [w for text in texts for w in (*text, b"")]
            symbols[others] = [self.own + ending_class(words[i]) for i in others.tolist()]
        return found, symbols


@dataclass
class Model:
    moves: np.ndarray      # states x states
    emissions: np.ndarray  # symbols x states


def count_words(docs: DataFrame) -> DataFrame:
    """``(word binary, n)`` over all of ``docs(text)``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
            if len(held) > 500_000:  # bounds memory; Spark adds up the parts
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Summarise ``counts(word, n)`` of a corpus of ``texts`` texts."""
    @F.pandas_udf("int")
    def word_class(words: pd.Series) -> pd.Series:
        return words.map(ending_class).astype("int32")

    # How many words occur n times, for each n, tells from which n on they fit.
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
    fitting = levels["n"][levels["words"].cumsum() <= COUNTED_WORDS]
    top = counts.where(F.col("n") >= (int(fitting.min()) if len(fitting) else 1 << 62)).toPandas()
    known = dict(sorted(zip(map(bytes, top["word"]), top["n"].tolist()), key=lambda x: (-x[1], x[0])))
    own = min(WORDS, len(known))
    sums = np.zeros((CLASSES, 2), dtype=np.int64)
    for row in counts.groupBy(word_class("word").alias("k")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sums[row["k"]] = row["n"], row["words"]
    tokens, distinct = sums.sum(axis=0) + (texts, texts > 0)
    for word in list(known)[:own]:
        sums[ending_class(word)] -= known[word], 1
    symbols = [i if i < own else own + ending_class(w) for i, w in enumerate(known)]
    return Vocabulary(int(tokens), int(distinct), {w: i for i, w in enumerate(known)},
                      np.array([*known.values(), texts, 0]), np.array([*symbols, own + CLASSES, 0]), own, np.log10(sums.sum(axis=1) + 1.0))


def first_model(words: Vocabulary) -> Model:
    """Word frequencies with some noise, so that training can tell the states apart."""
    rng = np.random.default_rng(30)
    weights = np.concatenate([words.counts[:words.own], 10 ** words.class_logs, [0.0]])
    emissions = weights[:, None] * np.exp(rng.normal(0, 1, (len(weights), STATES)))
    emissions[:, 0] = 0
    emissions[-1] = [1.0] + [0.0] * (STATES - 1)
    moves = np.full((STATES, STATES), 0.3 / STATES) + 0.7 * np.eye(STATES)
    moves[:, 0], moves[0] = 0.002, 1 / (STATES - 1)
    moves[0, 0] = 0.002
    return _normalised(moves, emissions)


def _normalised(moves: np.ndarray, emissions: np.ndarray) -> Model:
    return Model(moves / moves.sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0, keepdims=True))


def expected_counts(sequences: np.ndarray, model: Model, moves: np.ndarray, emissions: np.ndarray) -> float:
    """Add the expected moves and emissions of equally long symbol sequences; returns their log-likelihood.

    A sequence starts behind the end of a text or, if it was cut from one, in any state.
    """
    steps, rows = sequences.shape[1], len(sequences)
    given = model.emissions[sequences.T]  # step, sequence, state
    ahead, scale = np.empty_like(given), np.empty((steps, rows, 1))
    now = np.full((rows, STATES), 1 / STATES)
    for t in range(steps):
        now = (now @ model.moves if t else now) * given[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        now = now / scale[t]
        ahead[t] = now
    behind = np.ones((rows, STATES))
    for t in range(steps - 1, 0, -1):
        arrived = behind * given[t] / scale[t]
        moves += model.moves * (ahead[t - 1].T @ arrived)
        ahead[t] *= behind
        behind = arrived @ model.moves.T
    ahead[0] *= behind
    flat = sequences.T.reshape(-1)
    for state in range(STATES):
        emissions[:, state] += np.bincount(flat, weights=ahead[:, :, state].reshape(-1), minlength=len(emissions))
    return float(np.log10(scale).sum())


def _sequences(stream: np.ndarray) -> Iterator[np.ndarray]:
    whole = len(stream) // SEQUENCE * SEQUENCE
    blocks = stream[:whole].reshape(-1, SEQUENCE)
    for at in range(0, len(blocks), 1024):
        yield blocks[at:at + 1024]
    if whole < len(stream):
        yield stream[None, whole:]


def train(docs: DataFrame, words: Vocabulary, passes: int = PASSES) -> Model:
    """Baum-Welch over all of ``docs(text)``."""
    spark = docs.sparkSession
    model, shared = first_model(words), spark.sparkContext.broadcast(words)
    names = [f"s{i}" for i in range(STATES)]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                _, symbols = shared.value.encode([words_of(t) for t in batch["text"].iloc[at:at + 500]])
                yield pd.DataFrame({"symbols": [symbols.tobytes()]})

    encoded = stored(docs.select("text").mapInPandas(encode, "symbols binary"), "symbols")
    for _ in range(passes):
        current = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = current.value
            moves, emissions = np.zeros_like(own.moves), np.zeros_like(own.emissions)
            for batch in batches:
                for stream in batch["symbols"]:
                    for sequences in _sequences(np.frombuffer(stream, np.uint16)):
                        expected_counts(sequences, own, moves, emissions)
            every = np.vstack([emissions, moves])
            used = np.flatnonzero(every.any(axis=1))
            yield pd.DataFrame(every[used].astype(np.float32), columns=names).assign(row=used)

        sums = encoded.mapInPandas(expect, ", ".join(f"{n} float" for n in names) + ", row long").groupBy("row").agg(
            *[F.sum(n).alias(n) for n in names]).toPandas()  # a row per symbol and state
        every = np.zeros((len(model.emissions) + STATES, STATES))
        every[sums["row"].to_numpy(np.int64)] = sums[names].to_numpy(np.float64)
        emissions, moves = every[:-STATES] + _SMALL, every[-STATES:] + _SMALL
        emissions[:, 0], emissions[-1] = 0, [1.0] + [0.0] * (STATES - 1)
        model = _normalised(moves, emissions)
    return model


def log_likelihoods(texts: list[np.ndarray], model: Model) -> np.ndarray:
    """log10 of the exact probability of each symbol sequence, by the scaled forward recursion."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order])
    out = np.zeros(len(texts))
    if not len(texts):
        return out
    now = np.zeros((len(texts), STATES))
    now[:, 0] = 1  # behind the end of another text
    # Symbols step by step: those of all texts that are long enough, longest first.
    steps = np.concatenate([np.arange(n) for n in lengths])
    flat = np.concatenate([texts[i] for i in order])[np.argsort(steps, kind="stable")]
    running = len(texts) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    total, at = np.zeros(len(texts)), 0
    for rows in running.tolist():
        now = now[:rows] @ model.moves * model.emissions[flat[at:at + rows]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        total[:rows] += np.log10(scale)
        at += rows
    out[order] = total
    return out


#: What :func:`text_scores` adds to its rows.
SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_scores(docs: DataFrame, counts: DataFrame, words: Vocabulary, model: Model) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` in place of ``text``.

    ``counts(word, n)`` are the training counts that ``words`` was made from.
    ``base_score`` is the log10 probability under smoothed word frequencies,
    ``score`` that under the model.  NULL and empty texts consist of their end.
    Columns of ``docs`` that are called like one of these are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, model))
    names = {f"column_{i}": c for i, c in enumerate(docs.columns) if c not in ("text", *SCORES)}
    keys = list(names)
    docs = docs.select("text", *[F.col(f"`{c}`").alias(k) for k, c in names.items()])
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, hidden = shared.value
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                texts = [words_of(t) for t in part["text"]]
                places, symbols = own.encode(texts)
                sizes = np.array([len(t) + 1 for t in texts])
                starts = np.cumsum(sizes) - sizes
                counts_ = own.counts[places]
                logs = np.log10(counts_ + 1.0)
                # In a class, a word's share is its count plus one over those of all its words.
                classes = symbols.astype(np.int64) - own.own
                shares = np.where((classes >= 0) & (places != -2), logs - own.class_logs[classes % CLASSES], 0)
                chances = log_likelihoods(np.split(symbols, starts[1:]), hidden) + np.add.reduceat(shares, starts)
                others = [Counter(t[i] for i in np.flatnonzero(p[:-1] == -1).tolist())
                          for t, p in zip(texts, np.split(places, starts[1:]))]
                rows = zip(sizes, np.add.reduceat((counts_ > 0).astype(np.int64), starts), np.add.reduceat(logs, starts),
                           chances, [[{"word": w, "times": n} for w, n in o.items()] for o in others],
                           [secrets.randbits(63) for _ in texts])
                out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "chance", "others", "key"])
                yield pd.concat([part[keys].reset_index(drop=True), out], axis=1)

    scored = stored(docs.mapInPandas(score, "".join(f"{k} {kinds[k]}, " for k in keys) + (
        "n_tokens long, n_known long, base double, chance double, "
        "others array<struct<word:binary,times:long>>, key long")), "text-scores")
    # Words outside the shared counts: look them up in the whole table, then add them up by text.
    found = scored.select("key", F.inline("others")).join(counts, "word").groupBy("key").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    return scored.join(found, "key", "left").select(
        *[F.col(k).alias(c) for k, c in names.items()], "n_tokens", (F.col("n_known") + zero("more")).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("logs") - F.col("n_tokens") * float(np.log10(words.tokens + words.distinct + 1))).alias("base_score"),
        (F.col("chance") + zero("logs")).alias("score"))


def documents_by_likelihood(spark: SparkSession, location: str) -> DataFrame:
    """Score all documents by a model trained on six sevenths of them."""
    docs, held_out = table(spark, location, "documents"), in_fold("doc_id", 7, 2)
    training = docs.where(~held_out).select("text")
    counts = stored(count_words(training), "word-counts")
    words = vocabulary(counts, training.count())
    model = train(training, words)
    return text_scores(docs.select("doc_id", held_out.alias("held_out"), "text"), counts, words, model)
