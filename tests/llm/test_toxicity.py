import random

import numpy as np
import pytest

from marketlens.llm import toxicity


def made_up(n, seed):
    """Invented word salad; every fifth text has a made-up insult, in one of several forms."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("bdgklmnoprtu", k=rng.randint(3, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 120))
        if bad := i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["Zwerkel!", "zwerkels", "zwerkelig", "flumpf,"]))
        rows.append((i, " ".join(text), int(bad)))
    return rows


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up(3000, 1), "doc_id long, text string, toxic int").repartition(4)


def test_held_out_texts_are_told_apart(spark, texts):
    seen = texts.where("doc_id < 2000")
    # Only a part of the toxic texts is labelled, the rest is mixed with the clean ones.
    model = toxicity.fit(seen.select("doc_id", "text"), seen.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    rows = texts.where("doc_id >= 2000").select("toxic", toxicity.toxicity(spark, model).alias("s")).collect()
    assert np.mean([(r.s >= toxicity.THRESHOLD) == r.toxic for r in rows]) > 0.98


def test_risk_is_lowest_for_the_informative_word():
    toxic = np.array([True] * 50 + [False] * 200)
    docs = [np.array([0, 1])] * 50 + [np.array([0])] * 150 + [np.array([0, 1])] * 50
    weights, bias = toxicity.train_nnpu(docs, toxic, 0.25, 2)
    assert bias + weights[0] < -1 and bias + weights.sum() > 1


def test_without_toxic_labels_nothing_is_toxic(spark, odd_docs, no_docs):
    none = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for labels in (none, none.where("false")):
        model = toxicity.fit(odd_docs, labels)
        rows = odd_docs.select(toxicity.toxicity(spark, model).alias("s")).collect()
        assert len(rows) == odd_docs.count() and {r.s for r in rows} == {0.0}
        assert no_docs.select(toxicity.toxicity(spark, model)).count() == 0


def test_odd_texts_have_scores(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    model = toxicity.fit(odd_docs, labels)
    scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", toxicity.toxicity(spark, model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1] == scores[2]


def test_sums_over_all_texts_equal_plain_loops(spark, odd_docs, texts):
    docs = texts.select("text").union(odd_docs.select("text"))
    plain = [toxicity.features_of(toxicity.words_of(r.text)) for r in docs.collect()]
    features = sorted(set().union(*plain))[::7]
    assert toxicity.texts_with_features(docs, features).tolist() == [sum(f in p for p in plain) for f in features] + [len(plain)]

    rng = np.random.default_rng(3)
    value = rng.normal(size=len(features) + 1)
    numbers = [[i for i, f in enumerate(features) if f in p] for p in plain]
    expected = np.zeros(len(features) + 2)
    for found in numbers:
        logit = value[-1] + sum(value[i] for i in found)
        chance = 1 / (1 + np.exp(-logit))
        expected[[*found, -2]] += chance
        expected[-1] += np.log1p(np.exp(logit))
    encoded = spark.createDataFrame([(n,) for n in numbers], "numbers array<int>").repartition(3)
    assert np.allclose(toxicity.clean_means(encoded, value), expected / len(plain))


def test_sums_over_all_texts_correct_an_unlike_sample():
    # The sample says that the feature is as frequent among unlabelled texts as among toxic ones.
    toxic = [np.array([0])] * 50
    misleading, everyone = [np.array([0])] * 100, [np.array([0])] * 25 + [np.array([], dtype=int)] * 75
    whole = toxicity.train_nnpu(toxic + everyone, np.repeat([True, False], [50, 100]), 0.2, 1)
    value = None
    for _ in range(8):
        means = None if value is None else toxicity.Texts(everyone).clean_sums(value) / 100
        weights, bias = toxicity.train_nnpu(toxic + misleading[:60] + everyone[60:], np.repeat([True, False], [50, 100]), 0.2, 1,
                                            start=value, everyone=means)
        value = np.append(weights, bias)
    assert np.allclose(value.sum(), whole[0].sum() + whole[1], atol=0.1)
