"""What shared buyers tell: sellers at the centre of the market, and products to suggest."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.period import midnight
from marketlens.operators.dense_ids import add_dense_id
from marketlens.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from marketlens.operators.pairs import pairs_in_common
from marketlens.plans.reports import customers, items, orders
from marketlens.sources.store import TableStore

Tables = Mapping[str, DataFrame]

#: The chance that a step of the walk over sellers follows a link.
FOLLOW = 0.85
#: How far each step overshoots: the best factor for a walk over links that weigh the same both ways.
OVERSHOOT = 2 / (1 + (1 - FOLLOW ** 2) ** 0.5)
#: Steps until the shares are exact to about nine digits, and how many of them make one Spark job.
STEPS, STEPS_A_JOB = 36, 6
#: Products kept as companions of each product, and the buyers' weight that everyone's taste has beside its own buyers.
COMPANIONS, EVERYONE = 50, 400


def people_and(t: Tables, column: str, before: dt.date | str | None = None) -> DataFrame:
    """``(customer_unique_id, column)``: who bought from which seller, or which product, each once."""
    bought = orders(t, "customer_id", where=None if before is None else F.col("order_purchase_timestamp") < midnight(before))
    people = bought.join(customers(t, "customer_unique_id"), "customer_id").select("order_id", "customer_unique_id")
    return people.join(items(t, column).select("order_id", column), "order_id").select("customer_unique_id", column).distinct()


def rank_sellers_by_shared_buyers(t: Tables, store: TableStore) -> DataFrame:
    """Each seller with the number of sellers it shares buyers with, and its centrality among them.

    Centrality is the share of time that an endless walk spends at a seller: it
    follows a link with chance FOLLOW, in proportion to the people that both
    sellers share, and otherwise jumps to any seller.  All sellers are jumped to
    alike, those without links included, so the shares are proportional to the
    solution of ``x = 1 + FOLLOW * (x carried along the links)``.  Second-order
    Richardson iteration finds it in a third of the steps that walking takes.
    """
    store.write("seller_buyers", people_and(t, "seller_id"))
    links = store.write("seller_links", pairs_in_common(store.read("seller_buyers"), "customer_unique_id", "seller_id"))
    totals = links.groupBy("seller_id").agg(F.sum("groups").alias("total"), F.count(F.lit(1)).alias("linked_sellers"))
    sellers = store.write("linked_sellers", items(t, "seller_id").select("seller_id").distinct().join(totals, "seller_id", "left").select(
        "seller_id", F.coalesce("linked_sellers", F.lit(0)).alias("linked_sellers"), "total"))
    # A link from each seller to itself carries its own values to the next step.
    steps = store.write("seller_steps", links.join(sellers, "seller_id").select(
        "seller_id", "other", (F.col("groups") / F.col("total")).alias("share")).union(
        sellers.where("total IS NOT NULL").select("seller_id", F.col("seller_id").alias("other"), F.lit(None).cast("double"))))

    values = sellers.where("total IS NOT NULL").select("seller_id", F.lit(1.0).alias("now"), F.lit(1.0).alias("before"))
    few = sellers.count() <= DEFAULT_BROADCAST_ROWS
    for step in range(1, STEPS + 1):
        carried = F.coalesce(F.sum(F.col("now") * F.col("share")), F.lit(0.0))
        own = F.col("share").isNull()
        before = F.max(F.when(own, F.col("before")))
        values = steps.join(F.broadcast(values) if few else values, "seller_id").groupBy(F.col("other").alias("seller_id")).agg(
            (OVERSHOOT * (1 + FOLLOW * carried - before) + before).alias("next"), F.max(F.when(own, F.col("now"))).alias("before")
        ).select("seller_id", F.col("next").alias("now"), "before")
        if step % STEPS_A_JOB == 0:
            values = store.write(f"seller_values_{step}", values)
    ranked = sellers.join(values, "seller_id", "left").select("seller_id", "linked_sellers", F.coalesce("now", F.lit(1.0)).alias("value"))
    total = ranked.agg(F.sum("value").alias("all_values"))
    return ranked.join(F.broadcast(total)).select("seller_id", "linked_sellers", (F.col("value") / F.col("all_values")).alias("centrality"))


def suggest_products(t: Tables, store: TableStore, before: dt.date | str, n: int = 10) -> DataFrame:
    """The ``n`` products that each buyer is likeliest to buy next, judged by orders before a date.

    A product's chance is its share of buyers among those of a product that the
    person bought, whichever of these gives most, and at least its share among
    everyone.  The former is drawn towards the latter where a product has few
    buyers.  Suggestions are products that somebody bought, but not this person.
    """
    person = "customer_unique_id"
    bought = store.write("bought", people_and(t, "product_id", before))
    people = bought.select(person).distinct().count()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    places = store.write("products", add_dense_id(buyers, "place", [F.desc("buyers"), "product_id"]).withColumn(
        "chance", F.col("buyers") / people))

    known = places.select("product_id", "buyers", F.col("place").alias("own"))
    by_chance = Window.partitionBy("own").orderBy(F.desc("chance"), "other")
    chance = (F.col("groups") + EVERYONE * F.col("usual")) / (F.col("buyers") + EVERYONE)
    companions = pairs_in_common(bought, person, "product_id").join(known, "product_id").join(
        places.select(F.col("product_id").alias("other"), F.col("chance").alias("usual"), "place"), "other").select(
        "own", "other", "place", "usual", chance.alias("chance")).withColumn(
        "nth", F.row_number().over(by_chance)).where(F.col("nth") <= COMPANIONS)
    # Best first: the least of (-chance, place).
    offer = F.struct((-F.greatest("chance", "usual")).alias("unlikely"), "place")
    companions = store.write("companions", companions.groupBy("own").agg(F.sort_array(F.collect_list(offer)).alias("companions")))

    # What a person bought comes together once; all that follows stays with the person.
    baskets = bought.join(broadcast_if_small(places.select("product_id", "place")), "product_id").groupBy(person).agg(
        F.collect_list("place").alias("mine")).withColumn("enough", F.size("mine") + n)
    # Among the first n + k products of any list there are n that a buyer of k products hasn't bought.
    most = bought.groupBy(person).agg(F.count(F.lit(1)).alias("k")).agg(F.coalesce(F.max("k"), F.lit(0))).first()[0]
    usual = places.where(F.col("place") <= most + n).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("chance")).alias("unlikely"), "place"))).alias("usual"))
    none = F.array().cast(companions.schema["companions"].dataType)
    offers = baskets.select(person, "mine", "enough", F.posexplode("mine").alias("at", "own")).join(
        broadcast_if_small(companions, 200_000), "own", "left").join(F.broadcast(usual)).select(
        person, "mine", F.explode(F.concat(
            F.slice(F.coalesce("companions", none), F.lit(1), F.col("enough")),
            F.when(F.col("at") == 0, F.slice("usual", F.lit(1), F.col("enough"))).otherwise(none))).alias("offer"))

    best = Window.partitionBy(person).orderBy("unlikely", "place")
    ranked = offers.where(~F.array_contains("mine", F.col("offer.place"))).groupBy(person, F.col("offer.place").alias("place")).agg(
        F.min("offer.unlikely").alias("unlikely")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(broadcast_if_small(places.select("place", "product_id")), "place").select(person, "rank", "product_id")
