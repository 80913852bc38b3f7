"""Dataset manifest: digests, proofs and tampering against a plain hash tree."""

import os
import zlib
from hashlib import sha256

import duckdb
import pytest

from marketlens.llm import merkle


def joint(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def plain_tree(digests):
    """The root over ``digests`` and, for each, the siblings on its way up."""
    groups, proofs = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        pairs = range(0, len(digests), 2)
        for i in range(len(digests)):
            if i ^ 1 < len(digests):
                for leaf in groups[i]:
                    proofs[leaf].append(digests[i ^ 1])
        groups = [sum(groups[i:i + 2], []) for i in pairs]
        digests = [joint(*digests[i:i + 2]) for i in pairs]
    return digests[0], proofs


def plain_leaf(row):
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows):
    """``{(doc_id, leaf, subroot, root, proof digest, verified)}`` for rows (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees.append((own, *plain_tree([plain_leaf(r) for r in own])))
    root, upper = plain_tree([t[1] for t in trees])
    out = []
    for (own, subroot, proofs), rest in zip(trees, upper):
        for row, proof in zip(own, proofs):
            altered = row[0] is not None and row[3] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0
            out.append((row[0], plain_leaf(row), subroot, root, joint(*proof, *rest), not altered))
    return sorted(out, key=repr)


def results(df):
    return sorted(map(tuple, df.drop("folded_root").collect()), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_documents_match_a_plain_tree(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = duckdb.sql(f"SELECT doc_id, source, lang, n_chars, text FROM '{d}/documents.parquet'").fetchall()
    assert results(merkle.documents_with_proofs(spark, d)) == plain_manifest(rows)


@pytest.mark.parametrize("levels", [1, 3])
def test_trees_taller_than_one_task_builds(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rows = [(i, "s", lang, i, f"t{i}") for lang, n in ((None, 1), ("a", 11), ("b", 33), ("é", 2)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    leaves = docs.select("doc_id", "lang", merkle.row_digest(merkle.FIELDS).alias("leaf"))
    got = merkle.manifest(leaves, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("p"), merkle.fold("leaf", "proof").alias("folded")).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == [r[:5] for r in plain_manifest(rows)]
    assert all(r.folded == r.root for r in got)


def test_repeated_rows_clashing_columns_and_empty_tables(spark):
    leaf = merkle.row_digest(["id"]).alias("leaf")
    rows = spark.createDataFrame([(1, "x", "y", 5), (1, "x", "y", 5), (None, None, None, None)],
                                 "id long, grp string, root string, place long")
    got = merkle.manifest(rows.select("*", leaf), "grp", ["id"])
    assert got.columns == ["id", "grp", "place", "leaf", "subroot", "root", "proof"]
    assert got.count() == 3 and got.where(merkle.fold("leaf", "proof") != got["root"]).isEmpty()
    assert merkle.manifest(rows.where("false").select("*", leaf), "grp", ["id"]).isEmpty()
