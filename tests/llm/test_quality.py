import random

import numpy as np

from marketlens.llm import quality


def made_up(n, seed):
    """Invented sentences; every third one is spoilt by symbols, shouting or repetition."""
    rng, rows = random.Random(seed), []
    words = ["".join(rng.choices("abdegilmnorst", k=rng.randint(2, 9))) for _ in range(300)]
    for i in range(n):
        text = rng.choices(words, k=rng.randint(8, 80))
        if bad := i % 3 == 0:
            text = rng.choice([[w.upper() + "!!" for w in text], [w + "%%%" for w in text], text[:1] * len(text)])
        rows.append((i, " ".join(text), int(not bad)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    texts = spark.createDataFrame(made_up(1500, 2), "doc_id long, text string, quality int").repartition(4)
    model = quality.fit(texts, texts.where("doc_id < 1000").select("doc_id", "quality"))
    rows = texts.where("doc_id >= 1000").select("quality", quality.quality(spark, model).alias("s")).collect()
    assert np.mean([(r.s >= quality.THRESHOLD) == r.quality for r in rows]) > 0.97


def test_temperature_calibrates_probabilities():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 4))
    chance = 1 / (1 + np.exp(-2 * x[:, 0]))
    good = (rng.random(6000) < chance).astype(int)
    scores = quality.train(x[:4000], good[:4000]).scores(x[4000:])
    for low in np.arange(0, 1, 0.25):
        inside = (scores >= low) & (scores < low + 0.25)
        assert abs(good[4000:][inside].mean() - scores[inside].mean()) < 0.1


def test_vectors_do_not_depend_on_partitions(odd_docs):
    one, many = quality.word_vectors(odd_docs.coalesce(1)), quality.word_vectors(odd_docs.repartition(7))
    assert one.shape == (quality.ROWS, quality.LENGTH) and (one == many).all()
    assert np.allclose(np.linalg.norm(one[one.any(axis=1)], axis=1), 1, atol=1e-4)


def test_labels_that_are_missing_or_alike(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, None), (None, 0)], "doc_id long, quality int")
    for given, want in ((labels, 1.0), (labels.where("false"), 0.5)):
        model = quality.fit(odd_docs, given)
        assert {r.s for r in odd_docs.select(quality.quality(spark, model).alias("s")).collect()} == {want}
    assert no_docs.select(quality.quality(spark, quality.fit(no_docs, labels))).count() == 0


def test_odd_texts_have_scores(spark, odd_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    model = quality.fit(odd_docs, labels)
    scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", quality.quality(spark, model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1] == scores[2]
