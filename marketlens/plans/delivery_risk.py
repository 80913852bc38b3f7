"""How likely an order is to arrive after its estimated date, learned from past deliveries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.period import midnight
from marketlens.plans.reports import orders

Tables = Mapping[str, DataFrame]

# Days at which the effect of a longer promise may change.
KNOTS = (7.0, 14.0, 21.0, 28.0)


def late_delivery_risk(t: Tables, since: dt.date | str = dt.date(2018, 10, 1)) -> DataFrame:
    """Per order purchased on or after ``since``: whether it came late, and how likely that was.

    A logistic regression over all orders purchased before ``since`` with known
    outcome, on the days between purchase and estimated delivery; nothing that
    happens after the purchase is used.  Orders without an estimate get the share
    of late orders of the past, as do all when only one outcome was ever seen.
    ``was_late`` is NULL while the outcome is unknown, and without any past
    outcome the probability is one half.
    """
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    promised = (F.unix_micros(estimated.cast("timestamp")) -
                F.unix_micros(F.col("order_purchase_timestamp").cast("timestamp"))) / 86_400e6
    known = orders(t, "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
                   by_order=False).select(
        "order_id", "order_purchase_timestamp", (delivered > estimated).alias("was_late"), promised.alias("_days"),
        *[F.greatest(promised - k, F.lit(0.0)).alias(f"_over_{k:.0f}") for k in KNOTS])
    features = VectorAssembler(inputCols=[c for c in known.columns if c.startswith("_")], outputCol="_features")
    past = known.where((F.col("order_purchase_timestamp") < midnight(since)) & F.col("was_late").isNotNull())
    share = past.agg(F.avg(F.col("was_late").cast("double"))).first()[0]
    scored = known.where(F.col("order_purchase_timestamp") >= midnight(since))
    if share is None or share in (0.0, 1.0):
        return scored.select("order_id", "was_late", F.lit(0.5 if share is None else share).alias("late_probability"))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability").fit(
        features.transform(past.withColumn("_label", F.col("was_late").cast("double"))))
    # A missing estimate becomes zero days for the model, whose answer is then not used.
    rated = model.transform(features.transform(scored.withColumn("_unknown", F.col("_days").isNull()).na.fill(
        0.0, [c for c in known.columns if c.startswith("_")])))
    return rated.select("order_id", "was_late", F.when(F.col("_unknown"), F.lit(share)).otherwise(
        vector_to_array("_probability")[1]).alias("late_probability"))
