import itertools
import math
from collections import Counter

import numpy as np
import pytest

from marketlens.llm import hmm


def small_model(symbols, seed=1):
    rng = np.random.default_rng(seed)
    emissions = rng.random((symbols, hmm.STATES))
    emissions[:, 0], emissions[-1] = 0, [1.0] + [0.0] * (hmm.STATES - 1)
    return hmm._normalised(rng.random((hmm.STATES,) * 2), emissions)


def test_forward_recursion_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "STATES", 3)
    model = small_model(4)
    texts = [np.array(t, dtype=np.uint16) for t in ([3], [0, 3], [1, 2, 0, 3], [2, 2, 3])]
    for text, found in zip(texts, hmm.log_likelihoods(texts, model)):
        total = 0
        for path in itertools.product(range(3), repeat=len(text)):
            total += math.prod(model.moves[a, b] * model.emissions[s, b] for a, b, s in zip((0, *path), path, text))
        assert found == pytest.approx(math.log10(total))


def test_expected_counts_equal_brute_force(monkeypatch):
    monkeypatch.setattr(hmm, "STATES", 3)
    model, text = small_model(4), [0, 3, 1, 2]
    moves, emissions, total = np.zeros((3, 3)), np.zeros((4, 3)), 0
    for path in itertools.product(range(3), repeat=4):
        p = model.emissions[text[0], path[0]] / 3 * math.prod(
            model.moves[a, b] * model.emissions[s, b] for a, b, s in zip(path, path[1:], text[1:]))
        total += p
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
        for s, a in zip(text, path):
            emissions[s, a] += p
    found = np.zeros((3, 3)), np.zeros((4, 3))
    likelihood = hmm.expected_counts(np.array([text, text]), model, *found)
    assert likelihood == pytest.approx(2 * math.log10(total))
    assert np.allclose(found[0], 2 * moves / total) and np.allclose(found[1], 2 * emissions / total)


@pytest.fixture(scope="module")
def two_languages(spark):
    """Made-up texts in two invented languages that share no word."""
    rng = np.random.default_rng(3)
    words = [[f"{c}{i}" for i in range(60)] for c in "xy"]
    rows = [(i, " ".join(rng.choice(words[i % 2], 40))) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def scores(training, docs, monkeypatch=None):
    counts = hmm.count_words(training)
    words = hmm.vocabulary(counts, training.count())
    return hmm.text_scores(docs.select("doc_id", "text"), counts, words, hmm.train(training, words)).collect()


def test_states_learn_what_goes_together(two_languages):
    rows = scores(two_languages.where("doc_id < 300"), two_languages.where("doc_id >= 300"))
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 100 * 40 * 0.2


@pytest.mark.parametrize("shared", [100_000, 3, 0])
def test_base_scores_equal_plain_counting(odd_docs, monkeypatch, shared):
    monkeypatch.setattr(hmm, "COUNTED_WORDS", shared)
    training = odd_docs.where("doc_id < 14")
    texts = [(r.text or "").encode().lower().split() for r in training.collect()]
    counts = Counter(w for t in texts for w in t)
    tokens, distinct = sum(counts.values()) + len(texts), len(counts) + 1
    docs = {r.doc_id: (r.text or "").encode().lower().split() for r in odd_docs.collect()}
    rows = scores(training, odd_docs)
    assert len(rows) == odd_docs.count()
    for r in rows:
        text = docs[r.doc_id]
        base = sum(math.log10(counts[w] + 1) for w in text) + math.log10(len(texts) + 1)
        assert r.base_score == pytest.approx(base - (len(text) + 1) * math.log10(tokens + distinct + 1))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text) + 1, sum(w in counts for w in text) + 1, tokens)
        assert r.score <= 0


def test_no_texts_to_learn_from(odd_docs, no_docs):
    rows = scores(no_docs, odd_docs)
    assert {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)} and all(math.isfinite(r.score) for r in rows)
    assert scores(odd_docs, no_docs) == []


def test_columns_of_clashing_names(spark, odd_docs):
    training = odd_docs.select("text")
    counts = hmm.count_words(training)
    words = hmm.vocabulary(counts, training.count())
    model = hmm.first_model(words)
    names = ["key", "others", "base", "chance", "more", "logs", "column_0", "a.b"]
    docs = spark.createDataFrame([("the cat", *names, -1.0)], ["text", *names, "score"])
    (row,) = hmm.text_scores(docs, counts, words, model).collect()
    (plain,) = hmm.text_scores(docs.select("text"), counts, words, model).collect()
    assert list(row.asDict()) == [*names, *hmm.SCORES] and tuple(row) == (*names, *plain)
