"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces in a text; dynamic
programming keeps, for every position, the best score up to it and the number of
pieces that score takes.  Ties are settled as the tokenizer settles them: among
equally good ways to a position, the one whose last piece starts first.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import table

BLANK = "▁"
#: What an unknown character costs below the lowest score.
UNKNOWN_PENALTY = 10.0
#: Distinct words a process remembers before it starts afresh: bounds memory, not results.
REMEMBERED = 1_000_000


class Counter:
    """Counts the pieces of texts.

    ``pieces`` lists (piece, score).  Characters without a piece become one
    token for each byte of UTF-8 if ``byte_tokens``, else one token a run.
    ``lowest`` is the lowest score in the whole vocabulary, by default that of the pieces.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_tokens: bool = True, lowest: float | None = None):
        pieces = [(p, s) for p, s in pieces if p]
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = (min((s for _, s in pieces), default=0.0) if lowest is None else lowest) - UNKNOWN_PENALTY
        self.byte_tokens = byte_tokens
        # Unless a piece has a blank behind another character, no piece crosses the start of a run of blanks.
        self.by_word = BLANK in self.single and not any(BLANK in p.lstrip(BLANK) for p, _ in pieces)
        self.known: dict[str, int] = {}

    def _count(self, text: str) -> int:
        best, count, unknown = [0.0], [0], [False]
        matches = self.automaton.iter(text) if len(self.automaton) else iter(())
        match = next(matches, None)
        for end, character in enumerate(text):
            top = None
            while match is not None and match[0] == end:  # the longest piece comes first
                length, score = match[1]
                score += best[end + 1 - length]
                if top is None or score > top:
                    top, number = score, count[end + 1 - length] + 1
                match = next(matches, None)
            is_unknown = False
            if character not in self.single:
                score = best[end] + self.unknown
                if top is None or score > top:
                    more = len(character.encode("utf-8", "replace")) if self.byte_tokens else not unknown[end]
                    top, number, is_unknown = score, count[end] + more, True
            best.append(top)
            count.append(number)
            unknown.append(is_unknown)
        return count[-1]

    def count(self, text: str | None) -> int:
        """The number of tokens of a text whose blanks are not marked yet; 0 for NULL and empty texts."""
        if not text:
            return 0
        text = BLANK + text.replace(" ", BLANK)
        if not self.by_word:
            return self._count(text)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        total, blanks = 0, 0
        for word in text.split(BLANK)[1:]:
            blanks += 1  # a run of blanks belongs to the word behind it
            if word:
                key = BLANK * blanks + word if blanks > 1 else word
                found = self.known.get(key)
                if found is None:
                    found = self.known[key] = self._count(key if blanks > 1 else BLANK + word)
                total, blanks = total + found, 0
        return total + (self._count(BLANK * blanks) if blanks else 0)


_COUNTERS: dict[tuple, Counter] = {}


def vocabulary(model_path: str) -> tuple[tuple[tuple[str, float], ...], bool, float]:
    """The ordinary pieces of a sentencepiece model with their scores, whether it has byte tokens, the lowest score."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    pieces = tuple((model.id_to_piece(i), model.get_score(i)) for i in ids if not (
        model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)))
    return pieces, any(map(model.is_byte, ids)), min(map(model.get_score, ids))


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs(doc_id, text)``.

    The vocabulary and scores are those of a sentencepiece model, read as a
    unigram model; NULL and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(model_path))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        key = (model_path, len(shared.value[0]))
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = Counter(*shared.value)
        return pd.Series([_COUNTERS[key].count(t) for t in texts], dtype="int64")

    return docs.select("doc_id", count("text").alias("n_tokens"))


def documents_token_counts(spark: SparkSession, location: str, model_path: str | None = None) -> DataFrame:
    """The number of tokens of every document."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(table(spark, location, "documents"), path)
