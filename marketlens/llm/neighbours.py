"""Nearest neighbours by inner product, with candidates abandoned early.

Adding one component turns the largest inner product into the smallest
distance.  Vectors are dealt to the lists of a coarse clustering; a query is
compared with the lists nearest to it.  Inside a list, vectors are rotated at
random and kept in blocks of columns: after each block, a hypothesis test on the
partial distance tells which candidates can hardly be among the nearest, and only
the others go on (ADSampling: Gao and Long, SIGMOD 2023; column blocks: PDX,
Kuffo et al., SIGMOD 2025).  The survivors are scored exactly.

The clustering, the number of lists to probe and each query's first candidates,
which give its bound, come from a bounded sample; every vector is indexed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import hashed_sample, stored, table

#: Vectors that the index is fitted on, and queries among them that the number of probed lists is chosen with.
SAMPLE, TRIAL_QUERIES = 8_192, 256
RECALL = 0.97
#: Columns in a block, and how sure the test must be (larger: fewer true neighbours abandoned).
BLOCK, CAUTION = 16, 2.1
#: Vectors, and queries, that meet in one task at most.
GROUP = 8_192


@dataclass
class Index:
    length: int
    reach: float            # largest norm
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    sample: np.ndarray      # rotated sample vectors, for first bounds

    def rotated(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with the added component (0 for queries), rotated."""
        norms = np.einsum("ij,ij->i", vectors, vectors)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.reach ** 2 - norms))
        return (np.column_stack([vectors, last]) @ self.rotation).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T)


def fit_index(sample: np.ndarray, reach: float, k: int, total: int) -> Index:
    """Cluster the sample and choose how many lists to probe for the wanted recall."""
    rng = np.random.default_rng(40)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    index = Index(sample.shape[1], reach, rotation, np.zeros((1, len(rotation)), np.float32), 1, np.zeros((0, 1)))
    index.sample = index.rotated(sample, query=False)
    lists = int(min(256, max(1, len(sample) // 32), max(1, total ** 0.5 / 2)))
    centres = index.sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = _distances(index.sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, index.sample)
        sizes = np.bincount(nearest, minlength=lists)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres).astype(np.float32)
    index.centres = centres
    nearest = _distances(index.sample, centres).argmin(axis=1)
    trial = rng.choice(len(sample), min(len(sample), TRIAL_QUERIES), replace=False)
    queries = index.rotated(sample[trial], query=True)
    true = np.argsort(_distances(queries, index.sample), axis=1)[:, :k]
    places = np.argsort(np.argsort(_distances(queries, centres), axis=1), axis=1)
    needed = np.take_along_axis(places, nearest[true], axis=1).reshape(-1)
    index.probes = int(np.quantile(needed, RECALL)) + 1
    return index


def scan(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) whose squared distance may be within the query's bound; rows are rotated vectors."""
    length = queries.shape[1]
    partial = _distances(queries[:, :block], vectors[:, :block])
    found = np.nonzero(partial * (length / block) <= bounds[:, None] * (1 + CAUTION / block ** 0.5) ** 2)
    partial = partial[found]
    for start in range(block, length, block):
        stop = min(length, start + block)
        q, v = found
        difference = queries[q, start:stop] - vectors[v, start:stop]
        partial = partial + np.einsum("ij,ij->i", difference, difference)
        slack = (1 + CAUTION / stop ** 0.5) ** 2 if stop < length else 1 + 1e-4
        going = partial * (length / stop) <= bounds[q] * slack
        found, partial = (q[going], v[going]), partial[going]
    return found


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` nearest other rows found.

    ``vectors(vec_id, embedding)`` holds the candidates; ``is_query`` marks the
    queries among them.  ``score`` is the inner product in double precision; ties
    go to the smaller vec_id.  Vectors that are NULL, zero, or have NULL or
    non-finite components take no part, nor do those whose length differs from the
    most frequent one.  Rows that repeat a vec_id and vector count once.  Equal
    vectors are compared once, however many rows share them.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("v"))).withColumn("size", F.size("v"))
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.col("size") == sizes["size"]).select("vec_id", "v", F.coalesce("asks", F.lit(False)).alias("asks"))
    rows = stored(rows.withColumn("key", F.sha2(F.concat_ws(",", "v"), 256)), "vectors")

    # Of equal vectors, only the k + 1 smallest ids can be answers.  The first step splits large groups by id.
    few = rows.select("key", "vec_id").distinct().withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(256)))
    for keys in (("key", "part"), ("key",)):
        few = few.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("vec_id"))).where(F.col("place") <= k + 1)
    ids = few.groupBy("key").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    distinct = stored(rows.groupBy("key").agg(F.any_value("v").alias("v"), F.max("asks").alias("asks")).join(ids, "key").withColumn(
        "id", F.element_at("ids", 1)), "distinct-vectors")

    facts = distinct.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("norm")).first()
    chosen = hashed_sample(distinct.select("id", "v"), "id", SAMPLE).collect() or [distinct.select("id", "v").first()]
    sample, sample_ids = np.array([r["v"] for r in chosen]), np.array([r["id"] for r in chosen])
    known = spark.sparkContext.broadcast((sample, sample_ids))
    index = spark.sparkContext.broadcast(fit_index(sample, facts["norm"] ** 0.5, k + 1, facts["n"]))

    @F.pandas_udf("array<int>")
    def lists(found: pd.Series) -> pd.Series:
        own = index.value
        near = _distances(own.rotated(np.stack(found), query=False), own.centres).argmin(axis=1) if len(found) else []
        return pd.Series([[int(i)] for i in near], dtype=object)

    @F.pandas_udf("lists array<int>, bound double, first array<struct<id:long,score:double>>")
    def probes(found: pd.Series) -> pd.DataFrame:
        own, (vectors_, ids_), out = index.value, known.value, []
        for at in range(0, len(found), 512):
            exact = np.stack(found.iloc[at:at + 512])
            queries = own.rotated(exact, query=True)
            near = np.argsort(_distances(queries, own.centres), axis=1)[:, :own.probes].astype(np.int32)
            far = _distances(queries, own.sample)
            for i, lists_ in enumerate(near):
                best = np.argpartition(far[i], k)[:k + 1] if far.shape[1] > k else np.arange(far.shape[1])
                bound = float(far[i, best].max()) if len(best) > k else np.inf
                scores = np.einsum("j,ij->i", exact[i], vectors_[best])
                out.append((lists_, bound, [{"id": a, "score": b} for a, b in zip(ids_[best].tolist(), scores.tolist())]))
        return pd.DataFrame(out, columns=["lists", "bound", "first"])

    # Large lists are split on both sides, so that a bounded number of each meets in a task.
    held = stored(distinct.select("id", "v", F.explode(lists("v")).alias("list")), "listed-vectors")
    queries = stored(distinct.where("asks").select("id", "v", probes("v").alias("p")).select("id", "v", "p.*"), "queries")
    asked = queries.select("id", "v", "bound", F.explode("lists").alias("list"))
    count = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias(name))
    parts = F.broadcast(count(held, "held_parts").join(count(asked, "asked_parts"), "list"))  # a row per list

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        return df.join(parts, "list").select(*df.columns, part, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        own, out = index.value, []
        if len(queries) and len(candidates):
            exact = np.stack(candidates["v"])
            vectors_ = own.rotated(exact, query=False)
            for at in range(0, len(queries), 256):
                some = queries.iloc[at:at + 256]
                asking = np.stack(some["v"])
                q, v = scan(own.rotated(asking, query=True), some["bound"].to_numpy(), vectors_)
                out.append(pd.DataFrame({"query": some["id"].to_numpy()[q], "id": candidates["id"].to_numpy()[v],
                                         "score": np.einsum("ij,ij->i", asking[q], exact[v])}))
        found = pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})
        best = found.sort_values(["query", "score", "id"], ascending=[True, False, True])
        return best.groupby("query").head(k + 1)

    keys = ["list", "held_parts", "asked_parts"]
    pairs = dealt(asked, "asked_parts", "held_parts").groupBy(*keys).cogroup(
        dealt(held, "held_parts", "asked_parts").groupBy(*keys)).applyInPandas(search, "query long, id long, score double")
    pairs = pairs.union(queries.select(F.col("id").alias("query"), F.inline("first"))).groupBy("query", "id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)

    # Back from distinct vectors to rows: all ids of the vectors found, less the query's own.
    answers = best.join(distinct.select("id", "ids"), "id").groupBy("query").agg(
        F.collect_list(F.struct((-F.col("score")).alias("far"), "ids")).alias("found")).select("query", F.slice(F.array_sort(F.flatten(
            F.transform("found", lambda f: F.transform(f["ids"], lambda i: F.struct(f["far"].alias("far"), i.alias("vec_id")))))),
            1, k + 1).alias("found"))
    asking = rows.where("asks").select("key", F.col("vec_id").alias("query_id")).distinct()
    own = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return asking.join(distinct.select("key", F.col("id").alias("query")), "key").join(answers, "query").select(
        "query_id", F.posexplode(own).alias("place", "f")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "f.vec_id", (-F.col("f.far")).alias("score"))


def neighbours_of_sampled_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector, among all vectors."""
    return nearest_by_inner_product(table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)
