"""Ranked lexical search over a grid of terms and documents kept as a K2-treap.

Rows of the grid are terms, columns are documents, and a cell holds what the
term adds to the document's score.  Each block of documents has its own tree:
the grid is quartered again and again, empty quarters are not stored, and each
quarter knows the largest impact inside it (Brisaboa et al., "Aggregated 2D range
queries on clustered points", 2016).  A search follows the rows of its terms down
together: the sum of their largest impacts bounds the score of every document in
a range of columns, so the most promising ranges are opened first and the others
never, once enough better documents are known.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.common import stored, table

#: Results per search.
BEST = 10
#: Searches answered in one pass over the documents; their texts are held by every task.
SEARCHES = 5_000
#: Documents, and cells, after which a tree is closed and the next one begun.
TREE_DOCUMENTS, TREE_CELLS = 16_384, 4_000_000
#: Ranges opened at once, the best first.
OPENED = 256
#: Separators become blanks and A-Z lower case; what is left of the UTF-8 bytes are terms.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: How many quarters lie before each one, by the set of those that are not empty.
_BEFORE = np.array([[bin(mask & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for mask in range(16)], np.int64)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of digits, letters and all characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2^32 moved to the even places."""
    out = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = (out | (out << np.uint64(shift))) & np.uint64(mask)
    return out


class ImpactTree:
    """A K2-treap over cells (row, column, impact); impacts are positive integers, and no cell is given twice."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, largest = codes[order], impacts[order].astype(np.int64)
        self.largest, self.first, self.quarters = [largest], [None], [None]
        for _ in range(self.height):
            above = codes >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]])) if len(above) else np.zeros(0, np.int64)
            held = np.left_shift(1, (codes & np.uint64(3)).astype(np.int64))
            largest = np.maximum.reduceat(largest, starts) if len(starts) else largest
            self.largest.append(largest)
            self.first.append(starts)
            self.quarters.append(np.bitwise_or.reduceat(held, starts) if len(starts) else held)
            codes = above[starts]

    def best(self, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` columns with the largest sums over ``rows``, best first, and the sums; ties go to the smaller column."""
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.largest[0]) or not len(rows):
            return columns, sums
        # A range of columns: its level, its place there, its bound and, for each row, the quarter that holds both (-1: empty).
        levels, places = np.array([self.height]), np.zeros(1, np.int64)
        nodes, bounds = np.zeros((1, len(rows)), np.int64), np.array([len(rows) * self.largest[-1][0]])
        while len(bounds):
            done = levels == 0
            if done.any():
                columns, sums = np.concatenate([columns, places[done]]), np.concatenate([sums, bounds[done]])
                order = np.lexsort((columns, -sums))[:count]
                columns, sums = columns[order], sums[order]
            going = ~done if len(sums) < count else ~done & (bounds >= sums[-1])
            levels, places, nodes, bounds = levels[going], places[going], nodes[going], bounds[going]
            if len(bounds) > OPENED:
                order = np.argpartition(-bounds, OPENED)
                chosen, rest = order[:OPENED], order[OPENED:]
            else:
                chosen, rest = np.arange(len(bounds)), np.zeros(0, np.int64)
            opened = [(levels[rest], places[rest], nodes[rest], bounds[rest])]
            for level in np.unique(levels[chosen]):
                at = chosen[levels[chosen] == level]
                own, below = nodes[at], level - 1
                held = np.where(own >= 0, self.quarters[level][own], 0)
                for half in (0, 1):
                    quarter = ((rows >> below) & 1) * 2 + half
                    found = (held >> quarter) & 1 == 1
                    inner = np.where(found, self.first[level][own] + _BEFORE[held, quarter], -1)
                    bound = np.where(found, self.largest[below][inner], 0).sum(axis=1)
                    some = bound > 0
                    opened.append((np.full(some.sum(), below), places[at][some] * 2 + half, inner[some], bound[some]))
            levels, places, nodes, bounds = (np.concatenate(parts) for parts in zip(*opened))
        return columns, sums


def _grid(docs: DataFrame, wanted: list[bytes]) -> DataFrame:
    """One row per block of documents: its cells for the ``wanted`` terms, and what it adds to the statistics.

    ``documents`` and ``length`` count documents with terms and all their terms;
    ``holders`` counts the documents that hold each wanted term.
    """
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(wanted)})

    def block(ids: list, sizes: list, cells: list) -> pd.DataFrame:
        # Columns in the order of the ids, so that ties are settled by place.
        named = np.array([i is not None for i in ids], bool)
        keys = np.array([i for i in ids if i is not None], np.int64)
        place = np.full(len(ids), -1)
        place[np.flatnonzero(named)[np.argsort(keys, kind="stable")]] = np.arange(len(keys))
        counts = np.array([len(c) for c in cells])
        term = np.fromiter((t for c in cells for t in c), np.int64, counts.sum())
        often = np.fromiter((n for c in cells for n in c.values()), np.int64, counts.sum())
        column = np.repeat(place, counts)
        keep = column >= 0
        lengths = np.array(sizes, np.int64)
        return pd.DataFrame({
            "documents": [int((lengths > 0).sum())], "length": [int(lengths.sum())],
            "holders": [np.bincount(term, minlength=len(known.value))],
            "ids": [np.sort(keys)], "sizes": [lengths[np.argsort(place, kind="stable")][len(ids) - len(keys):]],
            "term": [term[keep]], "column": [column[keep]], "often": [often[keep]]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, sizes, cells, total = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                found = Counter(map(known.value.get, words))
                found.pop(None, None)
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                sizes.append(len(words))
                cells.append(found)
                total += len(found)
                if len(ids) >= TREE_DOCUMENTS or total >= TREE_CELLS:
                    yield block(ids, sizes, cells)
                    ids, sizes, cells, total = [], [], [], 0
        if ids:
            yield block(ids, sizes, cells)

    # Ids as text until they are read: a NULL would turn a batch of them into floating-point numbers.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        read, "documents long, length long, holders array<long>, ids array<long>, sizes array<long>, term array<int>, "
              "column array<int>, often array<int>")


def _answers(docs: DataFrame, asked: list[list[bytes]], count: int) -> DataFrame:
    """``(search, doc_id, score)``: at least the ``count`` best documents for each list of terms in ``asked``."""
    spark = docs.sparkSession
    wanted = sorted({term for item in asked for term in item})
    place = {term: i for i, term in enumerate(wanted)}
    grid = stored(_grid(docs, wanted), "term-grid")
    total, length = grid.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = dict(grid.select(F.posexplode("holders").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(wanted))], np.int64)
    shared = spark.sparkContext.broadcast((weights, [np.array(sorted(place[t] for t in item), np.int64) for item in asked]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, searches = shared.value
        for batch in batches:
            for ids, sizes, term, column, often in zip(*(batch[c] for c in ("ids", "sizes", "term", "column", "often"))):
                long = 10 + 90 * sizes * total // max(length, 1)
                often = often.astype(np.int64)
                impacts = weights[term] * (1_000_000_000 * often // (1000 * often + 8 * long[column]))
                some = impacts > 0
                tree = ImpactTree(term[some], column[some], impacts[some])
                found = [(i, *tree.best(rows, count)) for i, rows in enumerate(searches)]
                yield pd.DataFrame({"search": np.repeat([i for i, _, _ in found], [len(c) for _, c, _ in found]),
                                    "doc_id": ids[np.concatenate([c for _, c, _ in found])],
                                    "score": np.concatenate([s for _, _, s in found])})

    return grid.select("ids", "sizes", "term", "column", "often").mapInPandas(search, "search int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``count`` best rows of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A term found tf times in a document of n terms adds w * (10^9 tf div (1000 tf +
    8 m)), where w grows with the term's rarity and m is 10 plus 90 times n over the
    mean length.  Terms of an item count once; rows that share an item_id are one
    item.  Documents that score 0 are left out, so NULL and empty texts on either
    side give no rows.  Rows that repeat a doc_id are ranked each; those without one
    count in the statistics only.
    """
    spark = docs.sparkSession
    texts = stored(items.select("item_id", "text").where("text IS NOT NULL").distinct(), "searches")
    blocks = max(1, math.ceil(texts.select("item_id").distinct().count() / SEARCHES))
    name = texts.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {name}, rank int, doc_id long, score long")
    for block in range(blocks):
        asked: dict = {}
        for item, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(item, set()).update(terms(text))
        if not asked:
            continue
        found = _answers(docs, list(asked.values()), count)
        best = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(list(enumerate(asked)), f"search int, item_id {name}")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
        out = out.union(found.join(F.broadcast(names), "search").select("item_id", "rank", "doc_id", "score"))
    return out


def documents_for_benchmark_items(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, location, "documents"), table(spark, location, "benchmark"))
