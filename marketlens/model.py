"""The marketplace data model: table schemas, primary keys and foreign keys.

Every column is nullable on input so that key checks can see bad rows.  Ids
are text; money is decimal(12,2); order times are shop-local timestamps
without a time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
COORD = T.DecimalType(11, 8)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_customer": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "shop_order": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_item": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "order_payment": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "order_review": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "product": _schema(
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "seller": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "geo_location": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", COORD),
        ("geolocation_lng", COORD), ("geolocation_city", S), ("geolocation_state", S)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_customer": ("customer_id",),
    "shop_order": ("order_id",),
    "order_item": ("order_id", "order_item_id"),
    "order_payment": ("order_id", "payment_sequential"),
    "order_review": ("review_id",),
    "product": ("product_id",),
    "seller": ("seller_id",),
}

# The generated key of the location table, added after cleaning.
GEO_ID = "geolocation_id"
GEO_ORDER = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
             "geolocation_city", "geolocation_state")


@dataclass(frozen=True)
class ForeignKey:
    """A declared reference from a child column to a parent column.

    ``on_delete`` is CASCADE, RESTRICT or SET NULL; every key cascades updates.
    """

    name: str
    child: str
    child_column: str
    parent: str
    parent_column: str
    on_delete: str


# The seven declared references.  Payments carry an order id but no declared
# reference, so deleting or re-keying an order leaves its payments as they are.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fk_order_item_order", "order_item", "order_id", "shop_order", "order_id", "CASCADE"),
    ForeignKey("fk_order_item_product", "order_item", "product_id", "product", "product_id", "RESTRICT"),
    ForeignKey("fk_order_item_seller", "order_item", "seller_id", "seller", "seller_id", "RESTRICT"),
    ForeignKey("fk_seller_geo", "seller", "seller_zip_code_prefix", "geo_location",
               "geolocation_zip_code_prefix", "SET NULL"),
    ForeignKey("fk_customer_geo", "shop_customer", "customer_zip_code_prefix", "geo_location",
               "geolocation_zip_code_prefix", "SET NULL"),
    ForeignKey("fk_order_review_order", "order_review", "order_id", "shop_order", "order_id", "CASCADE"),
    ForeignKey("fk_order_customer", "shop_order", "customer_id", "shop_customer", "customer_id", "CASCADE"),
)

# Tables a business-intelligence reader may see; items and reviews stay private.
BI_TABLES: tuple[str, ...] = ("shop_order", "product", "shop_customer", "order_payment",
                              "seller", "geo_location")

# Tables the reports look up by key, and the column each is laid out by.
CLUSTER_COLUMNS: dict[str, str] = {
    "geo_location": "geolocation_zip_code_prefix",
    "shop_customer": "customer_id",
    "order_payment": "order_id",
    "shop_order": "customer_id",
}


def children_of(parent: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def references_from(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]
