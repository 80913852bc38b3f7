"""Benchmark questions in a corpus, also where their numbers, names or units were changed.

Texts become templates: numbers, names (capitalised words inside a sentence)
and units are replaced by typed placeholders.  Windows of five template tokens
are hashed and joined with those of the benchmark.  Where they meet, the values
behind the placeholders must be consistent: one value of the question always
became the same value in the document.

Capitals mark a name, so a copy in other capitals gives another template.
Windows of the plain lower-cased tokens are therefore compared as well; either
kind is enough to find a question.  A question of fewer than five tokens is
one such window by itself.  Its words are common ones, so they must fill a whole
sentence or line, and a single word the whole text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import Remembered, stored, table
from marketlens.operators.joins import broadcast_if_small

#: Template tokens in a window, how many of them must be plain words, and the share of a question's windows to be found.
WINDOW, PLAIN_WORDS, SHARE = 5, 3, 0.8
UNITS = frozenset("""
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
    l ml liter liters litre litres gallon gallons s sec min h hr second seconds minute minutes hour hours
    day days week weeks month months year years dollar dollars euro euros cent cents usd eur percent
""".split())
#: Distinct pieces of text a process remembers before it starts afresh: bounds memory, not results.
REMEMBERED = 600_000
#: Bits of the filter that drops most windows before the join.
FILTER_BITS = 22
_TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+(?:['’][^\W\d_]+)?")
_SENTENCE = re.compile(r"""(?<=[.!?:])["')\]}»”’]*\s+|\n+""")
_RECORD = np.dtype([("inside", "<u8"), ("first", "<u8"), ("plain", "<u8"), ("slot_inside", "?"), ("slot_first", "?"), ("ends", "?")])
_PACK = struct.Struct("<QQQ???").pack
#: Keeps the hashes of plain windows apart from those of templates.
_PLAIN = np.uint64(0xD6E8FEB86659FD93)


def template_token(token: str, first: bool) -> tuple[str, bool]:
    """A token's form in a template and whether that is a placeholder; ``first`` in a sentence, capitals don't make a name."""
    if token[0].isdigit():
        return "<number>", True
    if token.lower() in UNITS:
        return "<unit>", True
    if not first and len(token) > 1 and token[0].isupper() and token[1:].islower():
        return "<name>", True
    return token.lower(), False


def _packed(piece: str) -> bytes:
    """A record for each token of a text piece: hashes and kinds inside and at the start of a sentence, and its plain hash."""
    tokens = _TOKEN.findall(piece)
    closed = piece.rstrip("\"')]}»”’")[-1:] in (".", "!", "?", ":")
    out = []
    for i, token in enumerate(tokens):
        inside, slot_inside = template_token(token, False)
        first, slot_first = template_token(token, True) if slot_inside else (inside, False)
        digest = xxhash.xxh64_intdigest(inside.encode("utf-8", "replace"))
        other = digest if first == inside else xxhash.xxh64_intdigest(first.encode("utf-8", "replace"))
        plain = xxhash.xxh64_intdigest(token.lower().encode("utf-8", "replace")) if slot_first else other
        out.append(_PACK(digest, other, plain, slot_inside, slot_first, closed and i == len(tokens) - 1))
    return b"".join(out)


_PIECES = Remembered(_packed, REMEMBERED)


def _records(text: str | None) -> np.ndarray:
    """The records of a text's tokens."""
    return np.frombuffer(b"".join(map(_PIECES.__getitem__, (text or "").split())), _RECORD)


def _combined(hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """One hash for each window of ``size`` token hashes."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for place in range(size if count else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + count]
    return total ^ (total >> np.uint64(32))


def template_windows(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and slots (token by window place) of each template window with enough plain words."""
    if len(tokens) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, WINDOW), bool)
    first = np.concatenate([[True], tokens["ends"][:-1]])
    slots = np.where(first, tokens["slot_first"], tokens["slot_inside"])
    held = np.lib.stride_tricks.sliding_window_view(slots, WINDOW)
    starts = np.flatnonzero(WINDOW - held.sum(axis=1) >= PLAIN_WORDS)
    return starts, _combined(np.where(first, tokens["first"], tokens["inside"]))[starts], held[starts]


def plain_windows(tokens: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` lower-cased tokens."""
    return _combined(tokens["plain"], size) ^ _PLAIN


def short_texts(text: str, size: int) -> np.ndarray:
    """The hashes of the sentences and lines of exactly ``size`` tokens; for one token, that of the text if it has no other."""
    parts = [text] if size == 1 else _SENTENCE.split(text)
    return np.array([plain_windows(r, size)[0] for r in map(_records, parts) if len(r) == size], np.uint64)


def _window_rows(rows: DataFrame, key: str, wanted: DataFrame | None = None) -> DataFrame:
    """``(key, plain, place, hash, n, slots)`` for the windows of ``rows(key, text)``: all, or those whose hash may be in ``wanted``.

    ``plain`` is the number of tokens in a plain window, 0 for a template.  ``n`` counts the text's windows of this
    kind; ``slots`` has the value behind each placeholder, NULL for plain words.  With ``wanted``, plain windows have the
    sizes found there, and equal ones of a text give one row, without a place.
    """
    mask, sizes = None, []
    if wanted is not None:
        bits = np.zeros(1 << FILTER_BITS, bool)
        found = wanted.select("plain", F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()
        sizes = [int(size) for size in found["plain"].unique() if size]
        bits[found["bit"].to_numpy(np.int64)] = True
        mask = rows.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if mask is None else np.unpackbits(mask.value).view(bool)
        for batch in batches:
            out = []
            for row, text in zip(batch[key], batch["text"]):
                records = _records(text)
                starts, hashes, held = template_windows(records)
                if bits is None:
                    chosen, size = range(len(starts)), min(WINDOW, len(records))
                    plain = plain_windows(records, size) if size else records["plain"]
                    out.extend((row, size, at, value, len(plain), None) for at, value in enumerate(plain.view(np.int64).tolist()))
                else:
                    chosen = np.flatnonzero(bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                    for size in sizes:
                        plain = plain_windows(records, size)
                        met = np.unique(plain[bits[(plain >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]])
                        if size < WINDOW and len(met):
                            met = np.intersect1d(met, short_texts(text, size))
                        out.extend((row, size, None, value, len(plain), None) for value in met.view(np.int64).tolist())
                if not len(chosen):
                    continue
                tokens = _TOKEN.findall(text) if held[chosen].any() else None
                for i in chosen:
                    at = int(starts[i])
                    slots = [tokens[at + k].lower() if held[i, k] else None for k in range(WINDOW)] if tokens else None
                    out.append((row, 0, at, int(hashes[i].view(np.int64)), len(starts), slots))
            frame = pd.DataFrame(out, columns=[key, "plain", "place", "hash", "n", "slots"])
            yield frame.astype({"place": "Int64"})

    return rows.where(F.col(key).isNotNull()).select(key, "text").mapInPandas(
        find, f"{key} long, plain int, place long, hash long, n long, slots array<string>")


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``(doc_id, item_id, share, changed_slots)`` where a document holds a benchmark text or a variant of it.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)``; ``share`` is the part
    of the item's windows found, at least the given one, by templates or by plain
    tokens, whichever finds more; ``changed_slots`` counts values that differ.
    NULL and empty texts match nothing.  Rows that share an id count as one text.
    """
    items = stored(_window_rows(benchmark, "item_id"), "benchmark-windows").select(
        "item_id", "plain", F.col("place").alias("item_place"), "hash", "n", F.col("slots").alias("item_slots"))
    sizes = items.groupBy("item_id").agg(
        F.max(F.when(F.col("plain") > 0, F.col("n"))).alias("plain_windows"),
        F.max(F.when(F.col("plain") == 0, F.col("n"))).alias("template_windows"))
    met = _window_rows(docs, "doc_id", items).drop("n").join(broadcast_if_small(items, 500_000), ["hash", "plain"])
    values = F.filter(F.transform(F.arrays_zip("item_slots", "slots"), lambda s: F.struct(
        s["item_slots"].alias("was"), s["slots"].alias("now"))), lambda s: s["was"].isNotNull())
    # Equal shifts belong to one copy of the question, so each group is at most as long as the item.
    # Plain windows have no shift: they hold no values that must agree.
    copies = met.groupBy("doc_id", "item_id", "plain", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_set(F.coalesce(values, F.array())))).alias("values"))
    consistent = F.size(F.array_distinct(F.transform("values", lambda s: s["was"]))) == F.size("values")
    changed = F.size(F.filter("values", lambda s: s["was"] != s["now"]))
    places = copies.select("doc_id", "item_id", F.explode("places").alias("place"), changed.alias("changed"), F.when(
        F.col("plain") > 0, "plain").when(consistent, "template").otherwise("inconsistent").alias("kind"))

    def of(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(column))

    found = places.groupBy("doc_id", "item_id").agg(
        F.size(F.collect_set(of("plain", "place"))).alias("plain_found"),
        F.size(F.collect_set(of("template", "place"))).alias("template_found"),
        F.coalesce(F.min(of("template", "changed")), F.min(of("inconsistent", "changed")), F.lit(0)).alias("changed_slots"))
    most = F.greatest(F.col("plain_found") / F.col("plain_windows"), F.col("template_found") / F.col("template_windows"))
    return found.join(broadcast_if_small(sizes, 500_000), "item_id").select(
        "doc_id", "item_id", most.alias("share"), "changed_slots").where(F.col("share") >= share)


def documents_with_benchmark_items(spark: SparkSession, location: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it gives away."""
    return contaminated(table(spark, location, "documents"), table(spark, location, "benchmark"))
