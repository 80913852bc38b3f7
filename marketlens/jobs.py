"""Runnable jobs: each reads the raw tables at a location and returns a DataFrame.

Every job takes ``(spark, location)``, where ``location`` is a folder holding
the eight tables as ``<name>.parquet``.  Report jobs are lazy: they return the
plan and the caller decides how to run it.  Jobs that change tables clean them
on the fly and write the changed ones, each once, to a new folder under the
session's shared folder (see :mod:`marketlens.session`); they return what they
wrote, as read back, or its row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.period import DEFAULT_END, DEFAULT_START
from marketlens.model import BI_TABLES, CLUSTER_COLUMNS, SCHEMAS, TABLES
from marketlens.plans import (affinity, audit, baskets, catalog, cleaning, comments, delivery_risk, demand, estimates, insights,
                              keys, locations, marts, repairs, reports, summaries, trends, views, waiting)
from marketlens.plans.cleaning import cleaned_sql, with_cleaned
from marketlens.session import new_run_dir
from marketlens.sources import sinks
from marketlens.sources.store import TableStore
from marketlens.sources.tables import load_tables, table_counts
from marketlens.streaming import jobs as streams
from marketlens.streaming.sources import table_stream


def _tables(spark: SparkSession, location: str, *names: str):
    return load_tables(spark, location, names)


# -- reports ----------------------------------------------------------------

def sales_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Total item price per seller over distinct item lines, highest first."""
    return reports.sales_by_seller(_tables(spark, location, "order_item"))


def top_customers_in_period(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The ten people who spent most on items in a period (default 2017-01-01..2018-12-31)."""
    return reports.top_customers_in_period(
        _tables(spark, location, "shop_order", "shop_customer", "order_item"), start, end)


def avg_review_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Item-weighted mean review score per seller, over cleaned reviews."""
    return reports.avg_review_by_seller(_tables(spark, location, "order_review", "order_item"))


def orders_in_period(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Orders of a period (default 2017-01-01..2018-12-31) with person, city, state and total paid."""
    return reports.orders_in_period(
        _tables(spark, location, "shop_order", "shop_customer", "order_payment"), start, end)


def top_products_in_period(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The five products with the most item lines in a period (default 2017-01-01..2018-12-31)."""
    return reports.top_products_in_period(_tables(spark, location, "order_item", "shop_order"), start, end)


def most_delayed_orders(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The ten orders of a period (default 2017-01-01..2018-12-31) delivered most days after the estimate."""
    return reports.most_delayed_orders(_tables(spark, location, "shop_order"), start, end)


def top_customers_by_payment(spark: SparkSession, location: str) -> DataFrame:
    """The ten people with the largest all-time payments."""
    return reports.top_customers_by_payment(
        _tables(spark, location, "shop_order", "shop_customer", "order_payment"))


def avg_delivery_days_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Mean carrier-to-delivery calendar days per customer state."""
    return reports.avg_delivery_days_by_state(_tables(spark, location, "shop_order", "shop_customer"))


# -- helpers for jobs that write ---------------------------------------------------

def new_store(spark: SparkSession, label: str) -> TableStore:
    """A new, empty table store under the session's shared folder."""
    return TableStore(spark, new_run_dir(spark, label))


def cleaned_store(spark: SparkSession, location: str, label: str, names=TABLES) -> TableStore:
    """A new store holding the cleaned ``names`` tables of ``location``."""
    store = new_store(spark, label)
    cleaning.clean_tables(load_tables(spark, location, names), store, names)
    return store


def cleaned_tables(spark: SparkSession, location: str, *names: str):
    """The cleaned tables as lazy plans (nothing written)."""
    raw = load_tables(spark, location, names or TABLES)
    return {n: cleaning.cleaned(raw, n) for n in raw}


# -- loading and cleaning --------------------------------------------------------

def load_raw_tables(spark: SparkSession, location: str) -> DataFrame:
    """Row and column counts of the eight tables, read under their declared schemas."""
    return table_counts(spark, load_tables(spark, location))


def _dedupe(spark: SparkSession, location: str, name: str) -> DataFrame:
    store = new_store(spark, f"dedupe-{name}")
    return cleaning.dedupe_table(load_tables(spark, location, [name]), store, name)


def dedupe_customers(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct customer rows as the new customer table."""
    return _dedupe(spark, location, "shop_customer")


def dedupe_orders(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct order rows as the new order table."""
    return _dedupe(spark, location, "shop_order")


def dedupe_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct item lines as the new item table."""
    return _dedupe(spark, location, "order_item")


def dedupe_payments(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct payment rows as the new payment table."""
    return _dedupe(spark, location, "order_payment")


def dedupe_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct review rows as the new review table (conflicts stay)."""
    return _dedupe(spark, location, "order_review")


def dedupe_products(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct product rows as the new product table."""
    return _dedupe(spark, location, "product")


def dedupe_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct seller rows as the new seller table."""
    return _dedupe(spark, location, "seller")


def dedupe_geo_locations(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct location rows as the new location table."""
    return _dedupe(spark, location, "geo_location")


def duplicate_review_ids(spark: SparkSession, location: str) -> DataFrame:
    """Review ids on two or more distinct review rows, with that count."""
    return cleaning.duplicate_review_ids(_tables(spark, location, "order_review"))


def drop_conflicting_review_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write the reviews without any conflicting review id."""
    store = new_store(spark, "reviews")
    return store.write("order_review",
                       cleaning.drop_conflicting_review_ids(_tables(spark, location, "order_review")))


def duplicate_item_keys(spark: SparkSession, location: str) -> DataFrame:
    """Item keys on several raw rows, telling copies from conflicts."""
    return cleaning.duplicate_item_keys(_tables(spark, location, "order_item"))


def duplicate_payment_keys(spark: SparkSession, location: str) -> DataFrame:
    """Payment keys on several raw rows, telling copies from conflicts."""
    return cleaning.duplicate_payment_keys(_tables(spark, location, "order_payment"))


def clean_tables(spark: SparkSession, location: str) -> DataFrame:
    """Clean all eight tables into a new store; rows before and after per table."""
    return cleaning.clean_tables(load_tables(spark, location), new_store(spark, "clean"))


def prepare_database(spark: SparkSession, location: str) -> DataFrame:
    """Clean, number locations, check keys and swap a new database in."""
    return keys.prepare_database(load_tables(spark, location), new_store(spark, "prepare"))


# -- keys ---------------------------------------------------------------------------

def validate_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Violations per declared key in the raw tables."""
    return keys.validate_constraints(load_tables(spark, location))


def primary_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Repeated or NULL key values in the cleaned tables."""
    return keys.primary_key_violations(cleaned_tables(spark, location))


def foreign_key_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Child values without a parent in the cleaned tables, per reference."""
    return keys.foreign_key_orphans(keys.cleaned_keys(load_tables(spark, location)))


def add_geolocation_ids(spark: SparkSession, location: str) -> DataFrame:
    """Write the distinct locations with dense ids in prefix and point order."""
    store = new_store(spark, "geo-ids")
    store.write("geo_location", keys.add_geolocation_ids(_tables(spark, location, "geo_location")))
    return store.spark.read.parquet(store.path("geo_location"))


def delete_customers_cascade(spark: SparkSession, location: str) -> DataFrame:
    """Erase the person owning the most accounts (ties: smallest id), with cascade."""
    t = cleaned_tables(spark, location, "shop_customer", "shop_order", "order_item", "order_review", "order_payment")
    c = t["shop_customer"]
    doomed = c.join(keys.most_accounts_person(c), "customer_unique_id", "left_semi").select("customer_id")
    return keys.delete_with_cascade(new_store(spark, "erase-person"), "shop_customer", doomed,
                                    report=("order_payment",), live=t)


def delete_orders_cascade(spark: SparkSession, location: str) -> DataFrame:
    """Delete orders with status exactly 'canceled', with their items and reviews."""
    t = cleaned_tables(spark, location, "shop_order", "order_item", "order_review", "order_payment")
    return keys.delete_with_cascade(new_store(spark, "delete-canceled"), "shop_order",
                                    F.col("order_status") == "canceled", report=("order_payment",), live=t)


def product_delete_blockers(spark: SparkSession, location: str) -> DataFrame:
    """Item lines that forbid deleting the products without a category."""
    t = cleaned_tables(spark, location, "product", "order_item")
    return keys.delete_restricted(new_store(spark, "delete-products"), "product",
                                  F.col("product_category_name").isNull(), "order_item", "product_id",
                                  live=t).select("order_id", "order_item_id", "product_id")


def seller_delete_blockers(spark: SparkSession, location: str) -> DataFrame:
    """Item lines that forbid deleting sellers without a known location."""
    t = cleaned_tables(spark, location, "seller", "order_item", "geo_location")
    prefixes = t["geo_location"].select(F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix")).distinct()
    located = t["seller"].join(prefixes, "seller_zip_code_prefix", "left_semi").select("seller_id")
    unlocated = t["seller"].join(located, "seller_id", "left_anti").select("seller_id")
    return keys.delete_restricted(new_store(spark, "delete-sellers"), "seller", unlocated, "order_item", "seller_id",
                                  live=t).select("order_id", "order_item_id", "seller_id")


# Bounds of the region the shop delivers to; points outside are bad data.
LAT_RANGE = (-40.0, 5.0)
LNG_RANGE = (-75.0, -30.0)


def delete_locations_set_null(spark: SparkSession, location: str) -> DataFrame:
    """Delete location points outside the delivery region; clear prefixes that used them."""
    t = cleaned_tables(spark, location, "geo_location", "seller", "shop_customer")
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outside = ~lat.between(*LAT_RANGE) | ~lng.between(*LNG_RANGE)
    return keys.delete_with_cascade(new_store(spark, "delete-locations"), "geo_location", outside, live=t)


def rekey_orders(spark: SparkSession, location: str) -> DataFrame:
    """Upper-case the ids of orders purchased before 2017 and carry them to children."""
    t = cleaned_tables(spark, location, "shop_order", "order_item", "order_review", "order_payment")
    old = t["shop_order"].where(F.col("order_purchase_timestamp") < F.lit("2017-01-01").cast("timestamp_ntz"))
    return keys.rekey(new_store(spark, "rekey-orders"), "shop_order", "order_id",
                      keys.upper_case_mapping(old, "order_id"), report=("order_payment",), live=t)


def rekey_customers(spark: SparkSession, location: str) -> DataFrame:
    """Upper-case the account ids of the person owning the most accounts."""
    t = cleaned_tables(spark, location, "shop_customer", "shop_order")
    c = t["shop_customer"]
    mine = c.join(keys.most_accounts_person(c), "customer_unique_id", "left_semi")
    return keys.rekey(new_store(spark, "rekey-customers"), "shop_customer", "customer_id",
                      keys.upper_case_mapping(mine, "customer_id"), live=t)


def rekey_products(spark: SparkSession, location: str) -> DataFrame:
    """Upper-case the ids of products without a category."""
    t = cleaned_tables(spark, location, "product", "order_item")
    old = t["product"].where(F.col("product_category_name").isNull())
    return keys.rekey(new_store(spark, "rekey-products"), "product", "product_id",
                      keys.upper_case_mapping(old, "product_id"), live=t)


def rekey_sellers(spark: SparkSession, location: str) -> DataFrame:
    """Upper-case the id of the seller with the most item lines."""
    t = cleaned_tables(spark, location, "seller", "order_item")
    top = keys.busiest_seller(t["order_item"])
    return keys.rekey(new_store(spark, "rekey-sellers"), "seller", "seller_id",
                      keys.upper_case_mapping(top, "seller_id"), live=t)


def rekey_zip_prefixes(spark: SparkSession, location: str) -> DataFrame:
    """Prefix zip codes that start with '0' with 'X', in locations, sellers and customers."""
    t = cleaned_tables(spark, location, "geo_location", "seller", "shop_customer")
    z = F.col("geolocation_zip_code_prefix")
    mapping = (t["geo_location"].where(z.startswith("0")).select(z.alias("old")).distinct()
               .select("old", F.concat(F.lit("X"), "old").alias("new")))
    return keys.rekey(new_store(spark, "rekey-zips"), "geo_location", "geolocation_zip_code_prefix", mapping,
                      unique=False, live=t)


# -- locations ------------------------------------------------------------------------

def zip_centroids(spark: SparkSession, location: str) -> DataFrame:
    """Mean point of each zip prefix's distinct locations."""
    return locations.zip_centroids(_tables(spark, location, "geo_location"))


def sellers_within_radius(spark: SparkSession, location: str) -> DataFrame:
    """Sellers within 1000 km of (-18, -52), nearest first."""
    return locations.sellers_within_radius(_tables(spark, location, "seller", "geo_location"))


def sellers_within_radius_of_zip(spark: SparkSession, location: str) -> DataFrame:
    """Sellers within 100 km of the best-covered prefix's centroid."""
    return locations.sellers_within_radius_of_zip(_tables(spark, location, "seller", "geo_location"))


_SHIPPING = ("order_item", "shop_order", "shop_customer", "seller", "geo_location")


def item_shipping_distance(spark: SparkSession, location: str) -> DataFrame:
    """Seller-to-customer distance of every distinct item line."""
    return locations.item_shipping_distance(_tables(spark, location, *_SHIPPING))


def avg_shipping_distance_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Mean item-line shipping distance per customer state."""
    return locations.avg_shipping_distance_by_state(_tables(spark, location, *_SHIPPING))


def sellers_near_customers(spark: SparkSession, location: str) -> DataFrame:
    """Sellers within 100 km of each customer zip prefix."""
    return locations.sellers_near_customers(_tables(spark, location, "shop_customer", "seller", "geo_location"))


# -- order health -----------------------------------------------------------------------

def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Per seller: item lines, sales and item-weighted review score."""
    return insights.seller_scorecard(_tables(spark, location, "seller", "order_item", "order_review"))


def late_orders_by_state(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per state: delivered orders of a period (default 2017-2018) and the late ones among them."""
    return insights.late_orders_by_state(_tables(spark, location, "shop_order", "shop_customer"), start, end)


def order_payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Item, freight and paid totals per order, and the gap between them."""
    return insights.order_payment_reconciliation(
        _tables(spark, location, "shop_order", "order_item", "order_payment"))


def person_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Per person: accounts, orders, item spend and payments."""
    return insights.person_rollup(
        _tables(spark, location, "shop_customer", "shop_order", "order_item", "order_payment"))


def orders_missing_children(spark: SparkSession, location: str) -> DataFrame:
    """Orders without item lines, payments or a review."""
    return insights.orders_missing_children(
        _tables(spark, location, "shop_order", "order_item", "order_payment", "order_review"))


def review_response_days_by_seller(spark: SparkSession, location: str) -> DataFrame:
    """Reviews per seller and the mean calendar days until they were answered."""
    return insights.review_response_days_by_seller(_tables(spark, location, "order_review", "order_item"))


def delivery_time_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Orders whose delivery timestamps run backwards."""
    return insights.delivery_time_anomalies(_tables(spark, location, "shop_order"))


def late_delivery_risk(spark: SparkSession, location: str) -> DataFrame:
    """How likely each order since October 2018 was to arrive late, learned from earlier ones."""
    return delivery_risk.late_delivery_risk(_tables(spark, location, "shop_order"))


def delivery_time_curves(spark: SparkSession, location: str) -> DataFrame:
    """Share of orders still waited for after each number of days, per customer state."""
    return waiting.delivery_time_curves(_tables(spark, location, "shop_order", "shop_customer"))


# -- what customers buy and say --------------------------------------------------------------

def products_bought_together(spark: SparkSession, location: str) -> DataFrame:
    """Sets of products that at least two orders, and one in 100,000, have in common."""
    return baskets.products_bought_together(_tables(spark, location, "order_item"), new_store(spark, "baskets"))


def rank_sellers_by_shared_buyers(spark: SparkSession, location: str) -> DataFrame:
    """How central each seller is among the sellers it shares buyers with."""
    t = _tables(spark, location, "order_item", "shop_order", "shop_customer")
    return affinity.rank_sellers_by_shared_buyers(t, new_store(spark, "seller-ranks"))


def suggest_products(spark: SparkSession, location: str, before="2018-10-01") -> DataFrame:
    """Ten products for every buyer to buy next, learned from the orders before a date."""
    t = _tables(spark, location, "order_item", "shop_order", "shop_customer")
    return affinity.suggest_products(t, new_store(spark, "suggestions"), before)


def forecast_category_demand(spark: SparkSession, location: str) -> DataFrame:
    """Items sold per category in the coming months, and how well the same method did in the last three."""
    store = new_store(spark, "demand")
    t = _tables(spark, location, "order_item", "shop_order", "product")
    return demand.category_demand(store.write("monthly_demand", demand.monthly_demand(t)))


def search_review_comments(spark: SparkSession, location: str) -> DataFrame:
    """Index all review comments and find the ten best for each standing search."""
    store = new_store(spark, "comments")
    comments.index_comments(_tables(spark, location, "order_review"), store)
    return comments.search_comments(store)


def people_and_spend_for_any_months(spark: SparkSession, location: str) -> DataFrame:
    """Estimated buyers and median order total for every span of months, from monthly summaries."""
    return summaries.people_and_spend_for_any_months(
        _tables(spark, location, "shop_order", "shop_customer", "order_payment"), new_store(spark, "summaries"))


# -- marts ------------------------------------------------------------------------------

def build_sales_mart(spark: SparkSession, location: str) -> DataFrame:
    """Write one wide row per sold item line."""
    t = _tables(spark, location, "order_item", "shop_order", "shop_customer", "seller", "product", "order_review")
    return new_store(spark, "mart").write("sales_mart", marts.sales_mart(t))


def score_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Score each buyer from 1 to 5 by last purchase, number of orders and money spent."""
    t = _tables(spark, location, "shop_customer", "shop_order", "order_payment")
    return marts.with_scores(new_store(spark, "buyers").write("buyers", marts.buyers(t)))


# -- repairs ------------------------------------------------------------------------------

def enforce_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Write the cleaned tables with all references holding; what was cleared or set aside."""
    t = cleaned_tables(spark, location, "shop_customer", "shop_order", "order_item", "order_review", "product",
                       "seller", "geo_location")
    return repairs.enforce_foreign_keys(t, new_store(spark, "references"))


def harmonize_city_names(spark: SparkSession, location: str) -> DataFrame:
    """Write customers, sellers and locations with one name per city; the names found."""
    return repairs.harmonize_city_names(_tables(spark, location, *repairs.CITY_COLUMNS), new_store(spark, "cities"))


def refresh_catalog_reports(spark: SparkSession, location: str) -> DataFrame:
    """Load the tables into a new database, clean them there and store the eight reports beside them."""
    folder = new_run_dir(spark, "database")
    database = "market_" + folder.rsplit("-", 1)[1]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    catalog.save_tables(load_tables(spark, location), database)
    return catalog.refresh_reports(spark, database)


# -- publishing ----------------------------------------------------------------------------

def publish_bi_extract(spark: SparkSession, location: str) -> DataFrame:
    """Publish the six BI tables, cleaned, to a new extract folder; returns the manifest."""
    target = new_run_dir(spark, "bi-extract")
    return sinks.publish_bi_extract(cleaned_tables(spark, location), target)


def write_clustered_tables(spark: SparkSession, location: str) -> DataFrame:
    """Write the lookup tables bucketed and sorted by their key columns."""
    target = new_run_dir(spark, "clustered")
    return sinks.write_clustered_tables(cleaned_tables(spark, location), target)


def write_orders_by_purchase_month(spark: SparkSession, location: str) -> DataFrame:
    """Write cleaned orders partitioned by purchase month."""
    target = new_run_dir(spark, "orders-by-month")
    orders = cleaned_tables(spark, location, "shop_order")["shop_order"]
    return sinks.write_orders_by_month(orders, f"{target}/shop_order.parquet")


def register_report_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the two seller views and query them with plain SQL."""
    views.register_report_views(_tables(spark, location, "order_item", "order_review"))
    return views.sellers_from_views(spark)


def run_report(spark: SparkSession, location: str, name: str = "orders_in_period",
               start=None, end=None) -> DataFrame:
    """Run a report by name, as a stored-procedure call does; period reports may be given other dates."""
    t = load_tables(spark, location, ("shop_order", "shop_customer", "order_item", "order_payment",
                                      "order_review"))
    return views.run_report(t, name, start, end)


# -- audit -------------------------------------------------------------------------------------

def audit_order_inserts(spark: SparkSession, location: str) -> DataFrame:
    """Audit records for every distinct order, as if each had just been inserted."""
    orders = cleaned_tables(spark, location, "shop_order")["shop_order"]
    return audit.audit_records(orders)


def append_audit_log(spark: SparkSession, location: str) -> DataFrame:
    """Append the audit records of all distinct orders to a new, empty log."""
    log = audit.AuditLog(spark, f"{new_run_dir(spark, 'audit')}/audit_log.parquet")
    log.append(audit_order_inserts(spark, location), batch_id=0)
    return log.read()


# -- streams ------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, label: str):
    root = new_run_dir(spark, label)
    return TableStore(spark, root), f"{root}/_checkpoint"


def _stream(spark: SparkSession, location: str, name: str):
    return table_stream(spark, location, name)


def sales_by_seller_stream(spark: SparkSession, location: str) -> DataFrame:
    """Sales per seller, kept current from a stream of item lines."""
    store, checkpoint = _stream_dirs(spark, "sales-stream")
    streams.sales_by_seller_stream(_stream(spark, location, "order_item"), store, checkpoint)
    return store.read("sales_by_seller")


def dedupe_orders_stream(spark: SparkSession, location: str) -> DataFrame:
    """Each distinct order written once from a stream of order rows."""
    store, checkpoint = _stream_dirs(spark, "orders-stream")
    sink = store.path("shop_order")
    streams.dedupe_stream(_stream(spark, location, "shop_order"), sink, checkpoint, key=["order_id"])
    return spark.read.parquet(sink)


def avg_delivery_days_by_state_stream(spark: SparkSession, location: str) -> DataFrame:
    """Delivery days per state, kept current from a stream of orders."""
    store, checkpoint = _stream_dirs(spark, "delivery-stream")
    streams.avg_delivery_days_by_state_stream(_stream(spark, location, "shop_order"),
                                              _tables(spark, location, "shop_customer")["shop_customer"],
                                              store, checkpoint)
    return store.read("avg_delivery_days_by_state")


def review_conflicts_stream(spark: SparkSession, location: str) -> DataFrame:
    """Conflicting review ids, flagged from a stream of reviews."""
    store, checkpoint = _stream_dirs(spark, "review-stream")
    streams.review_conflicts_stream(_stream(spark, location, "order_review"), store, checkpoint)
    if not store.exists("review_conflicts"):
        return cleaning.duplicate_review_ids(_tables(spark, location, "order_review")).limit(0)
    return streams.latest(store, "review_conflicts", ["review_id"])


def audit_order_inserts_stream(spark: SparkSession, location: str) -> DataFrame:
    """Audit records for orders arriving on a stream, with dense ids."""
    root = new_run_dir(spark, "audit-stream")
    log = audit.AuditLog(spark, f"{root}/audit_log.parquet")
    streams.audit_stream(_stream(spark, location, "shop_order"), log, f"{root}/_checkpoint")
    return log.read()


# -- estimates ------------------------------------------------------------------------------------

def approx_top_products_in_period(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Top five products of a period (default 2017-2018) from a frequent-items sketch."""
    return estimates.approx_top_products_in_period(_tables(spark, location, "order_item", "shop_order"),
                                                   start, end)


def approx_top_sellers_by_sales(spark: SparkSession, location: str) -> DataFrame:
    """Top ten sellers by sales (summed exactly; see the estimates module)."""
    return estimates.approx_top_sellers_by_sales(_tables(spark, location, "order_item"))


def approx_people_in_period(spark: SparkSession, location: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct people who ordered in a period (default 2017-2018), from a HyperLogLog++ sketch."""
    return estimates.approx_people_in_period(_tables(spark, location, "shop_order", "shop_customer"),
                                             start, end)


# -- reference SQL (DuckDB) over the raw tables, for tests of the jobs above ---------


LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count, CAST({len(SCHEMAS[n])} AS INTEGER) AS column_count "
    f"FROM {n}" for n in TABLES)

PUBLISH_BI_EXTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM ({cleaned_sql(n)})" for n in BI_TABLES)

WRITE_CLUSTERED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS cluster_column, COUNT(*) AS row_count FROM ({cleaned_sql(n)})"
    for n, c in CLUSTER_COLUMNS.items())

WRITE_ORDERS_BY_PURCHASE_MONTH_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, COUNT(*) AS row_count
FROM (SELECT DISTINCT * FROM shop_order) GROUP BY 1
"""

REGISTER_REPORT_VIEWS_SQL = f"""
WITH s AS ({reports.SALES_BY_SELLER_SQL}), r AS ({reports.AVG_REVIEW_BY_SELLER_SQL})
SELECT s.seller_id, s.total_sales, r.avg_review_score FROM s LEFT JOIN r ON s.seller_id = r.seller_id
"""

RUN_REPORT_SQL = reports.ORDERS_IN_PERIOD_SQL


def _summary_sql(rows: list[tuple[str, str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, CAST(({changed}) AS BIGINT) AS rows_changed, "
        f"CAST(({after}) AS BIGINT) AS rows_after" for n, changed, after in rows)


_ORDER_SIDE = ("shop_customer", "shop_order", "order_item", "order_review", "order_payment")

DELETE_CUSTOMERS_CASCADE_SQL = with_cleaned(*_ORDER_SIDE) + """,
person AS (SELECT customer_unique_id FROM c_shop_customer GROUP BY customer_unique_id
           ORDER BY COUNT(DISTINCT customer_id) DESC, customer_unique_id LIMIT 1),
gone_c AS (SELECT customer_id FROM c_shop_customer WHERE customer_unique_id IN (SELECT * FROM person)),
gone_o AS (SELECT order_id FROM c_shop_order WHERE customer_id IN (SELECT customer_id FROM gone_c))
""" + _summary_sql([
    ("shop_customer", "SELECT COUNT(*) FROM c_shop_customer WHERE customer_id IN (SELECT * FROM gone_c)",
     "SELECT COUNT(*) FROM c_shop_customer WHERE customer_id NOT IN (SELECT * FROM gone_c)"),
    ("shop_order", "SELECT COUNT(*) FROM c_shop_order WHERE order_id IN (SELECT * FROM gone_o)",
     "SELECT COUNT(*) FROM c_shop_order WHERE order_id NOT IN (SELECT * FROM gone_o)"),
    ("order_item", "SELECT COUNT(*) FROM c_order_item WHERE order_id IN (SELECT * FROM gone_o)",
     "SELECT COUNT(*) FROM c_order_item WHERE order_id NOT IN (SELECT * FROM gone_o)"),
    ("order_review", "SELECT COUNT(*) FROM c_order_review WHERE order_id IN (SELECT * FROM gone_o)",
     "SELECT COUNT(*) FROM c_order_review WHERE order_id NOT IN (SELECT * FROM gone_o)"),
    ("order_payment", "SELECT 0", "SELECT COUNT(*) FROM c_order_payment")])

DELETE_ORDERS_CASCADE_SQL = with_cleaned(*_ORDER_SIDE[1:]) + """,
gone_o AS (SELECT order_id FROM c_shop_order WHERE order_status = 'canceled')
""" + _summary_sql([
    ("shop_order", "SELECT COUNT(*) FROM c_shop_order WHERE order_id IN (SELECT * FROM gone_o)",
     "SELECT COUNT(*) FROM c_shop_order WHERE order_id NOT IN (SELECT * FROM gone_o)"),
    ("order_item", "SELECT COUNT(*) FROM c_order_item WHERE order_id IN (SELECT * FROM gone_o)",
     "SELECT COUNT(*) FROM c_order_item WHERE order_id NOT IN (SELECT * FROM gone_o)"),
    ("order_review", "SELECT COUNT(*) FROM c_order_review WHERE order_id IN (SELECT * FROM gone_o)",
     "SELECT COUNT(*) FROM c_order_review WHERE order_id NOT IN (SELECT * FROM gone_o)"),
    ("order_payment", "SELECT 0", "SELECT COUNT(*) FROM c_order_payment")])

PRODUCT_DELETE_BLOCKERS_SQL = """
SELECT order_id, order_item_id, product_id FROM (SELECT DISTINCT * FROM order_item)
WHERE product_id IN (SELECT product_id FROM (SELECT DISTINCT * FROM product) WHERE product_category_name IS NULL)
"""

SELLER_DELETE_BLOCKERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM seller),
bad AS (SELECT seller_id FROM s WHERE seller_zip_code_prefix IS NULL OR NOT EXISTS
        (SELECT 1 FROM geo_location g WHERE g.geolocation_zip_code_prefix = s.seller_zip_code_prefix))
SELECT order_id, order_item_id, seller_id FROM (SELECT DISTINCT * FROM order_item)
WHERE seller_id IN (SELECT seller_id FROM bad)
"""

DELETE_LOCATIONS_SET_NULL_SQL = with_cleaned("geo_location", "seller", "shop_customer") + """,
bad AS (SELECT * FROM c_geo_location WHERE geolocation_lat NOT BETWEEN -40 AND 5
        OR geolocation_lng NOT BETWEEN -75 AND -30),
zips AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM bad)
""" + _summary_sql([
    ("geo_location", "SELECT COUNT(*) FROM bad", "SELECT (SELECT COUNT(*) FROM c_geo_location) - (SELECT COUNT(*) FROM bad)"),
    ("seller", "SELECT COUNT(*) FROM c_seller WHERE seller_zip_code_prefix IN (SELECT z FROM zips)",
     "SELECT COUNT(*) FROM c_seller"),
    ("shop_customer", "SELECT COUNT(*) FROM c_shop_customer WHERE customer_zip_code_prefix IN (SELECT z FROM zips)",
     "SELECT COUNT(*) FROM c_shop_customer")])

REKEY_ORDERS_SQL = with_cleaned(*_ORDER_SIDE[1:]) + """,
m AS (SELECT DISTINCT order_id AS old FROM c_shop_order
      WHERE order_purchase_timestamp < TIMESTAMP '2017-01-01 00:00:00' AND upper(order_id) <> order_id)
""" + _summary_sql([
    ("shop_order", "SELECT COUNT(*) FROM c_shop_order WHERE order_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_shop_order"),
    ("order_item", "SELECT COUNT(*) FROM c_order_item WHERE order_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_order_item"),
    ("order_review", "SELECT COUNT(*) FROM c_order_review WHERE order_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_order_review"),
    ("order_payment", "SELECT 0", "SELECT COUNT(*) FROM c_order_payment")])

REKEY_CUSTOMERS_SQL = with_cleaned("shop_customer", "shop_order") + """,
person AS (SELECT customer_unique_id FROM c_shop_customer GROUP BY customer_unique_id
           ORDER BY COUNT(DISTINCT customer_id) DESC, customer_unique_id LIMIT 1),
m AS (SELECT DISTINCT customer_id AS old FROM c_shop_customer
      WHERE customer_unique_id IN (SELECT * FROM person) AND upper(customer_id) <> customer_id)
""" + _summary_sql([
    ("shop_customer", "SELECT COUNT(*) FROM c_shop_customer WHERE customer_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_shop_customer"),
    ("shop_order", "SELECT COUNT(*) FROM c_shop_order WHERE customer_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_shop_order")])

REKEY_PRODUCTS_SQL = with_cleaned("product", "order_item") + """,
m AS (SELECT DISTINCT product_id AS old FROM c_product
      WHERE product_category_name IS NULL AND upper(product_id) <> product_id)
""" + _summary_sql([
    ("product", "SELECT COUNT(*) FROM c_product WHERE product_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_product"),
    ("order_item", "SELECT COUNT(*) FROM c_order_item WHERE product_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_order_item")])

REKEY_SELLERS_SQL = with_cleaned("seller", "order_item") + """,
top AS (SELECT seller_id FROM c_order_item GROUP BY seller_id ORDER BY COUNT(*) DESC, seller_id LIMIT 1),
m AS (SELECT seller_id AS old FROM top WHERE upper(seller_id) <> seller_id)
""" + _summary_sql([
    ("seller", "SELECT COUNT(*) FROM c_seller WHERE seller_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_seller"),
    ("order_item", "SELECT COUNT(*) FROM c_order_item WHERE seller_id IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_order_item")])

REKEY_ZIP_PREFIXES_SQL = with_cleaned("geo_location", "seller", "shop_customer") + """,
m AS (SELECT DISTINCT geolocation_zip_code_prefix AS old FROM c_geo_location
      WHERE starts_with(geolocation_zip_code_prefix, '0'))
""" + _summary_sql([
    ("geo_location", "SELECT COUNT(*) FROM c_geo_location WHERE geolocation_zip_code_prefix IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_geo_location"),
    ("seller", "SELECT COUNT(*) FROM c_seller WHERE seller_zip_code_prefix IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_seller"),
    ("shop_customer", "SELECT COUNT(*) FROM c_shop_customer WHERE customer_zip_code_prefix IN (SELECT old FROM m)",
     "SELECT COUNT(*) FROM c_shop_customer")])

DEDUPE_ORDERS_STREAM_SQL = "SELECT DISTINCT * FROM shop_order"

APPROX_TOP_SELLERS_BY_SALES_SQL = """
SELECT seller_id, CAST(SUM(price) AS DECIMAL(22,2)) AS total_sales_est
FROM (SELECT DISTINCT * FROM order_item) GROUP BY seller_id
ORDER BY total_sales_est DESC, seller_id LIMIT 10
"""


# -- monthly and mix reports --------------------------------------------------------------


def monthly_sales_by_category(spark: SparkSession, location: str) -> DataFrame:
    """Item lines and sales per purchase month and product category."""
    return trends.monthly_sales_by_category(_tables(spark, location, "order_item", "shop_order", "product"))


def payment_mix(spark: SparkSession, location: str) -> DataFrame:
    """Payments, value and mean installments per payment type."""
    return trends.payment_mix(_tables(spark, location, "order_payment"))


def repeat_buyers_by_state(spark: SparkSession, location: str) -> DataFrame:
    """People who ordered per customer state, and those who ordered twice or more."""
    return trends.repeat_buyers_by_state(_tables(spark, location, "shop_order", "shop_customer"))


def delivery_performance_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Delivered and late orders, and mean days versus the estimate, per month."""
    return trends.delivery_performance_by_month(_tables(spark, location, "shop_order"))
