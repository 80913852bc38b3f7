import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    # The folder of public vocabulary files; deliberately no default.
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Texts made up for these tests: ties, odd characters, no words, special tokens, white space of all kinds.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A a A a", "The cat.  The CAT!\tthe\x0bcat\x85x", "naïve Éa ΑΣ σς İ ﬁ é",
             "日本語 123 4,5 😀👩‍👧", "<|endoftext|>x<|startoftext|> <|endoftext", "don't 'S they'rexx ''s",
             "word " * 3000, "x" * 4000, "\x00\x01\x1c y"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Every odd text twice under new ids, extra columns with clashing names, and a repeated row."""
    rows = [(i, t, "en", i) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:5], "doc_id long, text string, fp string, n_tokens long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
