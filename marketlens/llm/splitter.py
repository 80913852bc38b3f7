"""Normalising and splitting of text pieces by the rules of a tokenizer description."""

from __future__ import annotations

import json
import re

import regex
from tokenizers import Tokenizer

_LATIN = re.compile("[!-~\u00a1-\u024f]*")  # Latin letters, digits, punctuation: normal forms of themselves


def _byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


class Splitter:
    """Cuts pieces of text into the words that byte-pair encoding starts from.

    For tokenizers that lower-case, drop white space, split by a pattern and
    write words as byte symbols.  Common characters take a short way with the same
    pattern; all others go through the tokenizers library.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        self.rules = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes = dict(zip(range(256), _byte_symbols()))
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def _words(self, piece: str) -> list[str]:
        if _LATIN.fullmatch(piece):
            words = self.pattern.findall(piece.lower())
            return words if piece.isascii() else [w.encode().decode("latin-1").translate(self.bytes) for w in words]
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))]

    def parts(self, piece: str) -> list[str | int]:
        """The words of a piece without blanks, and the ids of special tokens written in it."""
        if self.cut is None or not self.cut.search(piece):
            return self._words(piece)
        return [part for k, text in enumerate(self.cut.split(piece))
                for part in ([self.special[text]] if k % 2 else self._words(text))]
