"""A dataset manifest: one root digest for a table, and for each row a proof that it belongs to it.

Rows are leaves of one hash tree per group; the groups' roots are the leaves of
the tree above them.  Two nodes side by side become their joint digest, a last
one without a partner its own digest, until one is left.

A proof is the list of siblings on the way from a leaf to the root.  Proofs are
made for all leaves at once by pointer jumping: each node holds the siblings
towards some ancestor, and joining the nodes with themselves doubles the
distance.  After k joins, proofs reach 2^k levels up.  Nodes that no later join
needs are dropped on the way, so nearly all work is on the leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.llm.common import stored, table
from marketlens.operators.dense_ids import add_dense_id
from marketlens.operators.joins import broadcast_if_small

#: Levels of the tree that one task builds from a run of neighbouring nodes; it gets 2^LEVELS nodes at most.
LEVELS = 12
#: What a step of a proof starts with: the node had no sibling, one to its right, or one to its left.
ALONE, RIGHT, LEFT = 0, 1, 2
_DIGEST = 32


def row_digest(columns: Sequence[str | Column]) -> Column:
    """The SHA-256 of a row as lowercase hex: per column its length in UTF-8 bytes, a colon and the value; ``-`` for NULL."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]), 256)


def _parent(*digests: bytes) -> bytes:
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def _run_builder(level: int, top: int):
    """A function that builds the tree over one run of neighbouring nodes, from ``level`` up to their ancestor at ``top``."""
    def build(run: pd.DataFrame) -> pd.DataFrame:
        run, out = run.sort_values("place"), []
        grp, first, digests = int(run["grp"].iloc[0]), int(run["place"].iloc[0]), list(run["digest"])
        for at in range(level, top):
            for i, own in enumerate(digests):
                other = i ^ 1
                step = bytes([ALONE]) if other >= len(digests) else bytes([RIGHT if i < other else LEFT]) + digests[other]
                out.append((grp, at, first + i, own, step))
            digests = [_parent(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
            first //= 2
        out.append((grp, top, first, digests[0], b""))
        return pd.DataFrame(out, columns=["grp", "level", "place", "digest", "step"])
    return build


def _tree_nodes(leaves: DataFrame, height: int) -> DataFrame:
    """``(grp, level, place, digest, step)`` for all nodes over ``leaves(grp, place, digest)``.

    ``step`` names the node's sibling.  Each round hashes runs of 2^LEVELS nodes
    up to their common ancestor, so no task holds more than one run.
    """
    nodes, level, current = [], 0, leaves
    while level < height:
        top = min(height, level + LEVELS)
        built = stored(current.groupBy("grp", F.shiftright("place", top - level).alias("run")).applyInPandas(
            _run_builder(level, top), "grp long, level int, place long, digest binary, step binary"), "hash-tree")
        nodes.append(built.where(F.col("level") < top))
        current = built.where(F.col("level") == top).select("grp", "place", "digest")
        level = top
    nodes.append(current.select("grp", F.lit(height).alias("level"), "place", "digest", F.lit(b"").alias("step")))
    return reduce(DataFrame.unionByName, nodes)


def _proofs(leaves: DataFrame) -> DataFrame:
    """``(grp, place, subroot, proof)`` for every leaf: the digest at the top of its group's tree and the steps there.

    Groups may differ in size: each node's way ends at its own group's top.
    """
    largest = leaves.agg(F.max("place")).first()[0]
    if largest is None:
        return leaves.select("grp", "place", F.col("digest").alias("subroot"), F.col("digest").alias("proof"))
    height = int(largest).bit_length()
    tops = leaves.groupBy("grp").agg(F.max("place").alias("last"))
    tops = tops.select("grp", F.length(F.regexp_replace(F.bin("last"), "^0$", "")).alias("top"))
    nodes = _tree_nodes(leaves, height).join(broadcast_if_small(tops), "grp").where("level <= top")
    subroots = nodes.where("level = top").select("grp", F.col("digest").alias("subroot"))
    reach = 1
    held = nodes.select("grp", "top", "level", "place", F.when(F.col("level") < F.col("top"), F.col("step")).otherwise(F.lit(b"")).alias("proof"))
    while reach < height:
        # Later joins ask for ancestors at multiples of twice this distance only.
        upper = held.where(F.col("level") > 0).select(
            "grp", F.col("level").alias("up_level"), F.col("place").alias("up_place"), F.col("proof").alias("rest"))
        held = held.where(F.col("level") % (2 * reach) == 0).select(
            "*", (F.col("level") + reach).alias("up_level"), F.expr(f"shiftright(place, {reach})").alias("up_place"))
        held = stored(held.join(broadcast_if_small(upper, 50_000), ["grp", "up_level", "up_place"], "left").select(
            "grp", "top", "level", "place", F.concat("proof", F.coalesce("rest", F.lit(b""))).alias("proof")), "hash-proofs")
        reach *= 2
    return held.where("level = 0").select("grp", "place", "proof").join(broadcast_if_small(subroots), "grp")


def manifest(leaves: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` (lowercase hex) and ``proof`` (binary) for every row.

    ``leaf`` holds each row's digest as hex.  Rows with the same ``group`` form a
    tree, ordered by ``order`` and, among equals, by ``leaf``; NULL is a group and
    comes first, as it does in every order.  Repeated rows are leaves of their
    own.  Columns called like one of the results are replaced.  An empty table
    gives no rows, and so no root.
    """
    keys = [f"_by{i}" for i in range(len(order))]
    rows = leaves.select(F.struct("*").alias("row"), F.col(group).alias("_group"), F.col(leaf).alias("_leaf"),
                         *[F.col(c).alias(k) for c, k in zip(order, keys)])
    groups = stored(add_dense_id(rows.select("_group").distinct(), "grp", [F.asc_nulls_first("_group")], start=0), "hash-groups")
    ordered = add_dense_id(rows, "_row", [F.asc_nulls_first(c) for c in ("_group", *keys, "_leaf")], start=0)
    starts = ordered.groupBy("_group").agg(F.min("_row").alias("_start"))
    starts = groups.alias("g").join(starts.alias("s"), F.col("g._group").eqNullSafe(F.col("s._group"))).select(
        F.col("g._group").alias("_of"), "grp", "_start")
    placed = stored(ordered.join(broadcast_if_small(starts), F.col("_group").eqNullSafe(F.col("_of"))).select(
        "row", "_leaf", "grp", (F.col("_row") - F.col("_start")).alias("place")), "hash-leaves")

    lower = _proofs(placed.select("grp", "place", F.unhex("_leaf").alias("digest")))
    tops = stored(lower.where("place = 0").select(
        F.lit(0).cast("long").alias("grp"), F.col("grp").alias("place"), F.col("subroot").alias("digest")), "hash-subroots")
    upper = _proofs(tops).select(F.col("place").alias("grp"), F.col("subroot").alias("root"), F.col("proof").alias("rest"))
    return placed.join(lower, ["grp", "place"]).join(broadcast_if_small(upper), "grp").select(
        *[F.col("row")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "proof")],
        F.lower(F.hex("subroot")).alias("subroot"), F.lower(F.hex("root")).alias("root"), F.concat("proof", "rest").alias("proof"))


def proof_steps(proof: bytes) -> list[tuple[int, bytes]]:
    """The steps of a proof from the leaf upwards: the side of the sibling, and its digest (empty if alone)."""
    steps, at = [], 0
    while at < len(proof):
        size = _DIGEST if proof[at] != ALONE else 0
        steps.append((proof[at], proof[at + 1:at + 1 + size]))
        at += 1 + size
    return steps


def folded_root(leaf: str, proof: bytes) -> str:
    """The root that a leaf digest leads to when it is joined with the siblings of a proof."""
    own = bytes.fromhex(leaf)
    for side, other in proof_steps(proof):
        own = _parent(own) if side == ALONE else _parent(own, other) if side == RIGHT else _parent(other, own)
    return own.hex()


@F.pandas_udf(StringType())
def fold(leaf: pd.Series, proof: pd.Series) -> pd.Series:
    """:func:`folded_root` for columns."""
    return pd.Series([folded_root(a, b) for a, b in zip(leaf, proof)], dtype=object)


@F.pandas_udf(StringType())
def proof_digest(proof: pd.Series) -> pd.Series:
    """One digest for a proof: of its siblings' hex digests in order."""
    return pd.Series([_parent(*[d for side, d in proof_steps(p) if side != ALONE]).hex() for p in proof], dtype=object)


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def documents_with_proofs(spark: SparkSession, location: str) -> DataFrame:
    """Every document's proof, checked against a copy in which one in seven has another length on record.

    The copy differs in ``n_chars`` where 7 divides the crc32 of the doc_id; a row
    is verified if its digest in the copy still leads to the root.
    """
    docs = table(spark, location, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    altered = row_digest([F.col("n_chars") + 1 if c == "n_chars" else c for c in FIELDS])
    leaves = docs.select("doc_id", "lang", row_digest(FIELDS).alias("leaf"), F.when(changed, altered).alias("altered"))
    return manifest(leaves, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"),
        fold(F.coalesce("altered", "leaf"), "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
