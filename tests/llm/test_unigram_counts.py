import os
import random

import pytest
from tokenizers import Tokenizer, models

from marketlens.llm.unigram_counts import Counter, token_counts, vocabulary


def by_library(pieces, text, **options):
    text = "▁" + text.replace(" ", "▁") if text else ""
    return len(Tokenizer(models.Unigram(pieces, unk_id=0, **options)).encode(text).ids)


@pytest.mark.parametrize("byte_tokens", [False, True])
def test_ties_and_unknown_characters_on_random_vocabularies(byte_tokens):
    rng = random.Random(9)
    for _ in range(80):
        found = {"".join(rng.choices("ab▁c", k=rng.randint(1, 4))) for _ in range(12)} | {"▁"} - {"c"}
        pieces = [(p, float(-rng.randint(1, 4))) for p in sorted(found)]  # few scores, so many ties
        extra = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)] * byte_tokens
        counter = Counter(pieces, byte_tokens)
        for _ in range(40):
            text = "".join(rng.choices("aabb cdé", k=rng.randint(0, 14)))
            assert counter.count(text) == by_library(extra + pieces, text, byte_fallback=byte_tokens), (pieces, text)


def test_documents_count_like_the_library(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces, byte_tokens, lowest = vocabulary(path)
    extra = [("<unk>", lowest)] + [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    library = Tokenizer(models.Unigram(extra + list(pieces), unk_id=0, byte_fallback=True))
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    rows = token_counts(odd_docs, path).collect()
    assert len(rows) == odd_docs.count() and byte_tokens
    for r in rows:
        text = texts[r.doc_id]
        assert r.n_tokens == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text
    assert token_counts(no_docs, path).count() == 0
