"""Near duplicates by SimHash fingerprints, found with pigeonring filtering.

The 64 bits are cut into a ring of segments.  If two fingerprints differ in at
most ``max_bits`` bits, some place on the ring starts a chain in which the
first l segments together differ in at most ``l * max_bits / segments`` bits,
for every l (Qin and Xiao, "Pigeonring", VLDB 2018).  As long as that budget is
below one bit, the segments must be equal: they are the join key.  The longer
chains then prune the candidates before the full comparison.

A key that many different fingerprints share (a large family of edited copies)
would give a quadratic number of pairs.  Those fingerprints are linked through
the values one bit away instead: two fingerprints differ in at most two bits
exactly if they share such a value, and at most 65 fingerprints can surround
one value.  Both ways are exact, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import stored, table
from marketlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 16
#: Keys shared by more distinct fingerprints than this are linked by neighbouring values.
CROWD = 32
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned 64-bit integer; 0 for a text without words.

    A-Z is lower-cased, words are runs of anything but ASCII white space, and
    a bit is set if more than half of the shingles' hashes have it.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *(ends[:max(0, len(parts) - words)].tolist())]
    stops = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), _HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + _HASHES_AT_ONCE], stops[at:at + _HASHES_AT_ONCE])], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint_column(text: str = "text", words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer with the same bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))
    return of(F.col(text))


def _rotated(value: Column, bits: int) -> Column:
    return value if bits == 0 else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _chain_holds(difference: Column, max_bits: int, segments: int) -> Column:
    """Whether the chain that starts at the top bit of ``difference`` stays within its budgets."""
    width, holds = 64 // segments, F.lit(True)
    for length in range(1, segments + 1):
        budget = length * max_bits // segments
        # The longest chain with a given budget covers the shorter ones.
        if length == segments or (length + 1) * max_bits // segments > budget:
            holds &= F.bit_count(F.shiftrightunsigned(difference, 64 - width * length)) <= budget
    return holds


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS,
                        crowd: int = CROWD) -> DataFrame:
    """Edges ``(u, v)`` joining every two of the distinct ``fp`` values in ``prints`` that
    differ in at most ``max_bits`` (1 or 2) bits: directly, or over a shared neighbour.
    """
    if max_bits not in (1, 2) or 64 % segments or segments <= max_bits:
        raise ValueError("max_bits must be 1 or 2, segments a divisor of 64 above max_bits")
    width = 64 // segments
    equal = max(length for length in range(1, segments) if length * max_bits < segments)
    keyed = prints.select("fp", F.explode(F.array([
        F.struct(F.lit(i).alias("turn"),
                 F.shiftrightunsigned(_rotated(F.col("fp"), i * width), 64 - equal * width).alias("part"))
        for i in range(segments)])).alias("k")).select("fp", "k.turn", "k.part")
    shared = keyed.groupBy("turn", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keyed = stored(keyed.join(shared, ["turn", "part"]), "simhash-keys")

    few = keyed.where(F.col("n") <= crowd)
    pairs = few.alias("a").join(few.alias("b"), ["turn", "part"]).where("a.fp < b.fp")
    turned = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    start = F.element_at(F.array([_rotated(turned, i * width) for i in range(segments)]), F.col("turn") + 1)
    near = pairs.where(_chain_holds(start, max_bits, segments)).where(F.bit_count(turned) <= max_bits).select(
        F.col("a.fp").alias("u"), F.col("b.fp").alias("v"))

    around = keyed.where(F.col("n") > crowd).select("fp").distinct().select("fp", F.explode(F.concat(
        F.array(F.col("fp")),
        F.transform(F.sequence(F.lit(0), F.lit(63)),
                    lambda i: F.col("fp").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))))
        .alias("centre"))
    if max_bits == 2:
        met = around.groupBy("centre").agg(F.array_sort(F.collect_set("fp")).alias("fps")).where(F.size("fps") > 1)
        crowded = met.select(F.col("fps")[0].alias("u"), F.explode("fps").alias("v")).where("u <> v")
    else:
        crowded = around.where("fp <> centre").join(
            prints.select(F.col("fp").alias("centre")), "centre", "left_semi").select(
            F.col("fp").alias("u"), F.col("centre").alias("v"))
    return near.union(crowded).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs(doc_id, text)``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, a row's own
    included.  NULL and empty texts have fingerprint 0 and are linked like any
    other.  Rows that share a doc_id stay separate rows; a NULL doc_id gets the
    component of its fingerprint (NULL if no other row is in it).
    """
    prints = stored(docs.select("doc_id", fingerprint_column("text", words).alias("fp")), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    found = connected_components(linked_fingerprints(distinct.select("fp"), max_bits))
    grouped = distinct.join(found, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(first, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def documents_by_simhash(spark: SparkSession, location: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(table(spark, location, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
