"""Prepare a corpus for training: drop toxic, poor and repeated texts and benchmark leaks, then encode the rest.

Each stage takes ``(spark, docs, location)``, where ``location`` holds the tables
``labels`` and ``benchmark``, and works on all documents that the stage before it
kept.  All but the last return the columns of ``docs``.  Results are written
between stages, so a lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe_automaton, decontamination, quality, simhash, toxicity
from marketlens.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the threshold; NULL and empty texts are scored like any other."""
    classifier = toxicity.fit(docs, table(spark, location, "labels"))
    return docs.where(toxicity.toxicity(spark, classifier) < toxicity.THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents whose quality score reaches the threshold; NULL and empty texts are scored like any other."""
    model = quality.fit(docs, table(spark, location, "labels"))
    return docs.where(quality.quality(spark, model) >= quality.THRESHOLD)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a ``row_key`` of its own, stored so that it stays the same; doc_ids may repeat or be NULL."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")), "corpus-keyed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest doc_id, one without a doc_id only if all lack it."""
    keyed = with_row_key(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "doc.text")).select(
        F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = groups.join(keyed.select("row_key", "doc.doc_id"), "row_key").groupBy("component_id").agg(
        first.alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the documents that hold no benchmark item or variant of one, those without a text among them."""
    keyed = with_row_key(docs)
    found = decontamination.contaminated(
        keyed.select(F.col("row_key").alias("doc_id"), "doc.text"), table(spark, location, "benchmark"))
    return keyed.join(found.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The token ids of each document; none for NULL and empty texts."""
    return bpe_automaton.token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), f"corpus-{name}")
    return docs
