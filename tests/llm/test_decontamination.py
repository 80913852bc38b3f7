import random

import pytest

from marketlens.llm.decontamination import contaminated

# Questions and documents are made up for these tests.
ITEMS = [
    (1, "Anna buys 12 apples for 3 dollars each. Later she gives 12 pears to her brother. How much did Anna pay at the market?"),
    (2, "The old lighthouse keeper counted every passing ship before the long winter storm arrived on the coast."),
    (3, None), (4, ""), (5, "12 34 56 78 90 12"), (6, "too short"),
]
COPY = ITEMS[0][1]
CHANGED = COPY.replace("12", "40").replace("3 dollars", "7 euros").replace("Anna", "Berta")
MIXED = COPY.replace("12 apples", "40 apples").replace("12 pears", "9 pears")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def found(spark, benchmark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("x", "item_id")
    return {(r.doc_id, r.item_id): r for r in contaminated(docs, benchmark).collect()}


def test_copies_and_changed_copies_are_found(spark, benchmark):
    filler = "nothing to see in this harmless sentence about gardens. " * 300
    rows = found(spark, benchmark, [COPY, filler + CHANGED + filler, ITEMS[1][1].upper(), filler, MIXED,
                                    "12 34 56 78 90 12", "too short", None, "", " ".join(COPY.split()[:12]), COPY * 50])
    assert set(rows) == {(0, 1), (1, 1), (2, 2), (5, 5), (6, 6), (10, 1)}
    assert rows[0, 1].changed_slots == 0 and rows[0, 1].share == 1 and rows[1, 1].changed_slots >= 3


def test_copies_in_other_capitals_or_after_a_heading_are_found(spark):
    items = [(1, "The ferry from Lisbon carries forty passengers and leaves the old harbour every morning before the "
                 "first bus reaches the bridge."), (2, "What is the capital of France?")]
    rows = found(spark, spark.createDataFrame(items, "item_id long, text string"),
                 [items[0][1].lower(), items[0][1].upper(), "Question\n" + items[1][1], "What is the capital of this firm?"])
    assert {key: (r.share, r.changed_slots) for key, r in rows.items()} == {(0, 1): (1, 0), (1, 1): (1, 0), (2, 2): (1, 0)}


def test_questions_of_few_words_or_mostly_numbers_are_found_whole(spark):
    items = [(1, "What is 2+2?"), (2, "12 km, 5 km, 7 km: mean?"), (3, "Name Peru's capital")]
    rows = found(spark, spark.createDataFrame(items, "item_id long, text string"),
                 ["A quiz. what is 2 + 2? Four, of course.", "Now: 12 km, 5 km, 7 km: mean? It is 8 km.", "NAME PERU'S CAPITAL",
                  "What is 2+3? And what is 22?", "12 km, 6 km, 8 km: mean?", "Name the capital of Peru", "What is"])
    assert {key: r.share for key, r in rows.items()} == {(0, 1): 1, (1, 2): 1, (2, 3): 1}


def test_one_word_is_found_only_as_a_whole_text(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "the end")], "item_id long, text string")
    rows = found(spark, items, ["Yes", " yes! ", "Yes. I agree.", "Yes\nNo", "She said yes", "So it goes. The end.", "in the end it was", "a\nTHE END\nb"])
    assert set(rows) == {(0, 1), (1, 1), (5, 2), (7, 2)}


def test_random_texts_match_a_plain_comparison(spark):
    rng = random.Random(8)
    words = ["red", "sea", "old", "map", "sun"]
    items = [" ".join(rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 6, 9, 12]))) for _ in range(40)]
    texts = ["\n".join(". ".join(" ".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(rng.randint(1, 3)))
                       for _ in range(rng.choice([1, 1, 2, 9]))) for _ in range(80)]
    texts += [f"{rng.choice(texts)} {item} {rng.choice(texts)}" for item in items[::2]]
    expected = set()
    for d, text in enumerate(texts):
        plain = text.replace(".", "").split()
        for i, item in enumerate(items):
            asked = item.split()
            if len(asked) == 1:
                hit = plain == asked
            elif len(asked) < 5:
                hit = any(part.replace(".", "").split() == asked for line in text.split("\n") for part in line.split(". "))
            else:
                places = range(len(asked) - 4)
                windows = {tuple(plain[k:k + 5]) for k in range(len(plain) - 4)}
                hit = sum(tuple(asked[k:k + 5]) in windows for k in places) >= 0.8 * len(places)
            expected |= {(d, i)} if hit else set()
    assert len(expected) > 20
    assert set(found(spark, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), texts)) == expected


def test_odd_texts_and_empty_tables(odd_docs, no_docs, benchmark):
    assert contaminated(odd_docs, benchmark).count() == 0
    assert contaminated(no_docs, benchmark).count() == 0
    assert contaminated(odd_docs, benchmark.where("false")).count() == 0
