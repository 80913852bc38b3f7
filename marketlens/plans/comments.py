"""Ranked search in review comments over a stored word index."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence

import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.cleaning import with_cleaned
from marketlens.plans.reports import clean_reviews
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]

#: What the shop keeps an eye on: not received, wrong item, fast delivery, dented packaging, stopped working.
SEARCHES = ("não recebi", "veio errado", "entrega rápida", "embalagem amassada", "parou de funcionar")
#: Folders of the index; a search reads those of its words only.
PARTS = 64
_WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def words(text: str | None) -> list[str]:
    """The words of a text: runs of letters or digits in lower case, without accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M"))
    return _WORD.findall(plain.lower())


_COUNTS = T.ArrayType(T.StructType().add("word", T.StringType()).add("times", T.IntegerType()))


@F.pandas_udf(_COUNTS)
def _word_counts(titles: pd.Series, messages: pd.Series) -> pd.Series:
    return pd.Series([[{"word": w, "times": n} for w, n in Counter(words(a) + words(b)).items()]
                      for a, b in zip(titles, messages)], dtype=object)


def _part(word):
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def index_comments(t: Tables, store: TableStore) -> None:
    """Store the words of all cleaned reviews in ``comment_words``, and their totals in ``comment_totals``.

    A row says how often a word is in a review and how many words the review has.
    Rows are laid out by word, so a search reads a small part of them.
    """
    reviews = clean_reviews(t, "review_id", "review_comment_title", "review_comment_message")
    counted = reviews.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL").select(
        "review_id", _word_counts("review_comment_title", "review_comment_message").alias("counts"))
    length = F.aggregate("counts", F.lit(0), lambda n, c: n + c["times"])
    found = counted.select("review_id", length.alias("length"), F.inline("counts")).withColumn("part", _part("word"))
    # A range of words per task: frequent words are cut by review, and each folder gets few files.
    store.stage("comment_words", found.repartitionByRange("part", "word", "review_id").sortWithinPartitions("part", "word"), ["part"])
    once = store.read_staged("comment_words").groupBy("review_id").agg(F.max("length").alias("length"))
    store.stage("comment_totals", once.agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("mean_length")))
    store.swap_all(["comment_words", "comment_totals"])


def search_comments(store: TableStore, searches: Sequence[str] = SEARCHES, count: int = 10) -> DataFrame:
    """The ``count`` best reviews for each search, read from the stored index alone.

    A word weighs more the fewer reviews have it, and less the longer the review is
    (BM25).  Case and accents never matter.  Equal scores, rounded to six decimals,
    go by the smallest review_id.
    """
    asked = [(s, w) for s in searches for w in sorted(set(words(s)))]
    if not asked:
        return store.spark.createDataFrame([], "search string, rank int, review_id string, score double")
    named = F.broadcast(store.spark.createDataFrame(asked, "search string, word string"))
    wanted = sorted({w for _, w in asked})
    parts = [r[0] for r in store.spark.createDataFrame([(w,) for w in wanted], "word string").select(_part("word")).distinct().collect()]
    hits = store.read("comment_words").where(F.col("part").isin(parts) & F.col("word").isin(wanted))
    totals = store.read("comment_totals").first()
    holders = F.broadcast(hits.groupBy("word").agg(F.count(F.lit(1)).alias("holders")))  # a row per word asked for
    weight = F.log(1 + (F.lit(totals["reviews"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    times = F.col("times") * 2.2 / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(totals["mean_length"]))
    scores = (hits.join(holders, "word").join(named, "word").groupBy("search", "review_id")
              .agg(F.round(F.sum(weight * times), 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "review_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= count).select("search", "rank", "review_id", "score")


# -- reference SQL (DuckDB) over the raw tables, for tests --------------------

SEARCH_COMMENTS_SQL = with_cleaned("order_review") + """,
r AS (SELECT review_id, regexp_extract_all(lower(strip_accents(
        COALESCE(review_comment_title, '') || ' ' || COALESCE(review_comment_message, ''))), '[\\p{L}\\p{Nd}]+') AS ws FROM c_order_review),
w AS (SELECT review_id, len(ws) AS l, unnest(ws) AS word FROM r WHERE len(ws) > 0),
f AS (SELECT review_id, l, word, COUNT(*) AS f FROM w GROUP BY ALL),
n AS (SELECT word, COUNT(*) AS n FROM f GROUP BY word),
a AS (SELECT COUNT(*) AS total, AVG(len(ws)) AS mean FROM r WHERE len(ws) > 0),
q AS (SELECT DISTINCT search, unnest(regexp_extract_all(lower(strip_accents(search)), '[\\p{L}\\p{Nd}]+')) AS word
      FROM (SELECT unnest(['""" + "', '".join(SEARCHES) + """']) AS search)),
s AS (SELECT search, review_id, round(SUM(ln(1 + (total - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word), a GROUP BY search, review_id),
k AS (SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, review_id) AS INTEGER) AS rank, review_id, score FROM s)
SELECT * FROM k WHERE rank <= 10
"""
