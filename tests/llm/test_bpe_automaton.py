import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.bpe_automaton import (Automaton, decoded_texts, encoder, token_digests, token_ids, tokenizer_spec)


def by_merging(word, merges):
    """Byte-pair encoding as usually stated: merge the pair of lowest rank, leftmost first."""
    symbols, rank = list(word), {m: i for i, m in enumerate(merges)}
    while pairs := [(rank[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in rank]:
        pair = merges[min(pairs)[0]]
        out, i = [], 0
        while i < len(symbols):
            both = tuple(symbols[i:i + 2]) == pair
            out.append("".join(symbols[i:i + 1 + both]))
            i += 1 + both
        symbols = out
    return symbols


def test_automaton_equals_merging_on_random_vocabularies():
    rng = random.Random(3)
    for _ in range(60):
        symbols, merges = list("abc"), []
        for _ in range(14):
            # A usable merge joins neighbours in some encoded word, as training would.
            text = by_merging("".join(rng.choices("abc", k=30)), merges)
            pairs = [p for p in zip(text, text[1:]) if "".join(p) not in symbols]
            if pairs:
                merges.append(rng.choice(pairs))
                symbols.append("".join(merges[-1]))
        automaton = Automaton({s: i for i, s in enumerate(symbols)}, merges)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 25)))
            assert [symbols[i] for i in automaton.encode(word)] == by_merging(word, merges)


def test_merge_that_never_applies_is_refused():
    with pytest.raises(ValueError):
        Automaton({"a": 0, "b": 1, "ab": 2, "bb": 3, "abb": 4}, [("a", "b"), ("b", "b"), ("a", "bb")])


def test_texts_encode_and_decode_like_the_library(odd_docs, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = token_digests(odd_docs, tokenizer_path).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_random_words_encode_like_the_library(tokenizer_path):
    library, own, rng = Tokenizer.from_file(tokenizer_path), encoder(tokenizer_spec(tokenizer_path)), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices("aaeehhiinorstt'. éñßÄ0!?漢Σ", k=rng.randint(1, 40)))
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_ids_go_back_to_text(odd_docs, no_docs, tokenizer_path):
    ids = token_ids(odd_docs, tokenizer_path)
    library = Tokenizer.from_file(tokenizer_path)
    texts = {r.doc_id: r.text for r in decoded_texts(ids, tokenizer_path).collect()}
    assert texts == {r.doc_id: library.decode(r.ids, skip_special_tokens=False) for r in ids.collect()}
    assert token_digests(no_docs, tokenizer_path).count() == 0
