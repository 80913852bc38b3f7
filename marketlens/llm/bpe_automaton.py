"""Byte-pair encoding by a tokenization automaton.

Merging symbol pairs in order of rank can be read as rewriting an automaton
that accepts symbol sequences (Berglund, Martens and van der Merwe,
"Constructing a BPE Tokenization DFA", CIAA 2024).  It starts with one state
and an arc for every single symbol.  Each merge (a, b) -> c adds a gadget:

* the state behind a is split off and loses its arc b, as "a b" no longer occurs;
* wherever an arc a leaves, an arc c leaves too;
* c leads to the state that b led to at this moment.

What remains after the last merge accepts exactly the sequences that BPE
produces, one for each word.  A state depends only on the arc that was taken
last, and a split state differs from its origin in a single arc, so the
automaton is kept as one gadget per merge: the arc it removed, and the rank up
to which an arc or state shares the past of another.  :meth:`Automaton.leads`
reads an arc from these and keeps it in the transition table.

Encoding walks a word over the arcs, longest label first, and steps back where
the table has no arc.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, table
from marketlens.llm.splitter import Splitter

_END = "\0"  # stands for the end-of-word mark, so that it is one symbol long
#: Entries after which a per-process table starts afresh: it bounds memory, not results.
TABLE_ENTRIES = 300_000


class Automaton:
    """The automaton of a list of merges, over symbols given as strings.

    ``ids`` maps the label of every arc to its id; ``merges`` lists the merged
    pairs in order of rank; ``suffix`` is the mark that labels carry at a word's end.
    """

    def __init__(self, ids: dict[str, int], merges, suffix: str = ""):
        mark = (lambda s: s[:-len(suffix)] + _END if s.endswith(suffix) else s) if suffix else (lambda s: s)
        self.end = _END if suffix else ""
        self.arcs = {mark(label): i for label, i in ids.items()}
        # By the first three symbols of labels: the length of the longest label that begins so.
        self.reach: dict[str, int] = {}
        for label in self.arcs:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))
        # Per arc: the pair it was merged from and the rank of that gadget (-1: single symbol).
        self.made = {i: (-1, -1, -1) for i in self.arcs.values()}
        self.removed: dict[tuple[int, int], int] = {}  # (last arc, next arc) -> rank of the gadget
        self.table: dict[tuple[int, int], bool] = {}
        for rank, (a, b) in enumerate(merges):
            self._add_gadget(rank, self.arcs[mark(a)], self.arcs[mark(b)], self.arcs[mark(a) + mark(b)])
        self.table.clear()

    def _add_gadget(self, rank: int, a: int, b: int, c: int) -> None:
        if not self._leads(a, b):
            raise ValueError(f"merge {rank} can never apply, as earlier merges take its symbols apart")
        if self.made[c][2] >= 0:
            raise ValueError(f"merge {rank} makes a symbol that another merge makes already")
        self.removed[a, b] = rank
        self.made[c] = (a, b, rank)

    def _leads(self, last: int, arc: int) -> bool:
        """Whether ``arc`` leaves the state behind ``last`` in the automaton built so far."""
        before = len(self.made)  # above every rank
        while True:
            if self.removed.get((last, arc), before) < before:
                return False
            from_last, from_arc = self.made[last][2], self.made[arc][2]
            if from_last < 0 and from_arc < 0:
                return True
            # Go back to the gadget that made the younger of the two.
            if from_last > from_arc:
                before, last = from_last, self.made[last][1]
            elif from_arc > from_last:
                # A pair of equal symbols was removed before its merged arc appeared.
                before, arc = from_arc + (self.made[arc][0] == self.made[arc][1]), self.made[arc][0]
            else:  # last and arc are the same merged symbol c = (a, b): "c c" is "a b a b"
                before, last, arc = from_last, self.made[last][1], self.made[arc][0]

    def leads(self, last: int, arc: int) -> bool:
        """The transition table: whether ``arc`` may follow the arc ``last``."""
        found = self.table.get((last, arc))
        if found is None:
            if len(self.table) >= TABLE_ENTRIES:
                self.table.clear()
            found = self.table[last, arc] = self._leads(last, arc)
        return found

    def encode(self, word: str) -> list[int]:
        """The ids of a word that has no blanks; symbols without an arc are an error."""
        word += self.end
        if word in self.arcs:
            return [self.arcs[word]]
        arcs, table, reach, size = self.arcs, self.table, self.reach, len(word)
        path, places, at, stop = [], [], 0, min(size, reach.get(word[:3], 2))
        while at < size:
            while stop > at:
                arc = arcs.get(word[at:stop])
                if arc is not None:
                    if not path:
                        break
                    leads = table.get((path[-1], arc))
                    if leads or leads is None and self.leads(path[-1], arc):
                        break
                stop -= 1
            else:  # no arc leads on: take a shorter one before
                if not path:
                    raise ValueError(f"no path for {word!r}")
                path.pop()
                stop, at = at - 1, places.pop()
                continue
            path.append(arc)
            places.append(at)
            at, stop = stop, min(size, stop + reach.get(word[stop:stop + 3], 2))
        return path


class TextEncoder:
    """Encodes and decodes whole texts like the tokenizer that ``spec`` (JSON) describes.

    The tokenizers library normalises and splits; ids and labels come from the
    automaton.  Texts are cut at blanks and line feeds, which no token crosses,
    and what a piece becomes is remembered.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.splitter = Splitter(spec)
        self.labels = {i: s for s, i in [*model["vocab"].items(), *self.splitter.special.items()]}
        self.known = Remembered(self._piece, TABLE_ENTRIES)
        self.words = Remembered(self.automaton.encode, TABLE_ENTRIES // 2)

    def _ids(self, piece: str) -> list[int]:
        out = []
        for part in self.splitter.parts(piece):
            out += [part] if isinstance(part, int) else self.words[part]
        return out

    def _piece(self, piece: str) -> tuple[bytes, str]:
        """Of a text without blanks: its ids as little-endian 32-bit integers, and its decoded text."""
        ids = self._ids(piece)
        return array("I", ids).tobytes(), self.decode(ids)

    def _pieces(self, text: str | None) -> list[tuple[bytes, str]]:
        return list(map(self.known.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of a text; none for NULL."""
        return np.frombuffer(b"".join([p[0] for p in self._pieces(text)]), dtype="<u4")

    def decode(self, ids) -> str:
        """The labels of the ids, with a blank between every two."""
        return " ".join(map(self.labels.__getitem__, ids))

    def digests(self, text: str | None) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids, SHA-256 of the decoded text."""
        pieces = self._pieces(text)
        ids = b"".join([p[0] for p in pieces])
        decoded = " ".join([p[1] for p in pieces if p[0]])
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(spec: str) -> TextEncoder:
    """This process's encoder for a tokenizer description; compiled once."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = TextEncoder(spec)
    return _ENCODERS[spec]


def tokenizer_spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row of ``docs(doc_id, text)``; NULL texts have no ids."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(spec.value)
        for batch in batches:
            for at in range(0, len(batch), 200):  # the ids of a whole batch would take much memory
                part = batch.iloc[at:at + 200]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"),
                                    "ids": [own.encode(t).view(np.int32) for t in part["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, "doc_id long, ids array<int>")


def decoded_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, text)`` for every row of ``encoded(doc_id, ids)``."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        own = encoder(spec.value)
        return pd.Series([own.decode([] if i is None else i) for i in ids], dtype=object)

    return encoded.select("doc_id", text("ids").alias("text"))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text; ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    One row for each row of ``docs(doc_id, text)``, repeated ones included.
    NULL and empty texts have no tokens and decode to the empty text.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(tokenizer_path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own = encoder(spec.value)
        return pd.DataFrame([own.digests(t) for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def documents_token_digests(spark: SparkSession, location: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of all documents."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(table(spark, location, "documents"), path)
