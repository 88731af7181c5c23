"""Declared schemas of the nine marketplace tables and of the wide table."""

from __future__ import annotations

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_ORDERS = _struct(
    ("order_id", STRING),
    ("customer_id", STRING),
    ("order_status", STRING),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _struct(
    ("order_id", STRING),
    ("order_item_id", INT),
    ("product_id", STRING),
    ("seller_id", STRING),
    ("shipping_limit_date", STRING),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _struct(
    ("order_id", STRING),
    ("payment_sequential", INT),
    ("payment_type", STRING),
    ("payment_installments", INT),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _struct(
    ("review_id", STRING),
    ("order_id", STRING),
    ("review_score", INT),
    ("review_comment_title", STRING),
    ("review_comment_message", STRING),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

PRODUCTS = _struct(
    ("product_id", STRING),
    ("product_category_name", STRING),
    ("product_name_lenght", INT),
    ("product_description_lenght", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", INT),
    ("product_length_cm", INT),
    ("product_height_cm", INT),
    ("product_width_cm", INT),
)

CUSTOMERS = _struct(
    ("customer_id", STRING),
    ("customer_unique_id", STRING),
    ("customer_zip_code_prefix", LONG),
    ("customer_city", STRING),
    ("customer_state", STRING),
)

SELLERS = _struct(
    ("seller_id", STRING),
    ("seller_zip_code_prefix", LONG),
    ("seller_city", STRING),
    ("seller_state", STRING),
)

GEOLOCATION = _struct(
    ("geolocation_zip_code_prefix", LONG),
    ("geolocation_lat", DOUBLE),
    ("geolocation_lng", DOUBLE),
    ("geolocation_city", STRING),
    ("geolocation_state", STRING),
)

CATEGORY_NAMES = _struct(
    ("product_category_name", STRING),
    ("product_category_name_english", STRING),
)

# Table name -> schema, in the order the tables are described.
TABLES: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_names": CATEGORY_NAMES,
}

# The seven tables the wide table joins.
WIDE_INPUTS = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "customers",
    "sellers",
)


def _wide_schema() -> T.StructType:
    seen: list[T.StructField] = []
    names: set[str] = set()
    for table in ("shop_orders", "order_items", "order_payments", "order_reviews",
                  "products", "customers", "sellers"):
        for f in TABLES[table].fields:
            if f.name not in names:
                names.add(f.name)
                seen.append(f)
    return T.StructType(seen)


# Columns of the wide table: each join key once, in join order.
WIDE = _wide_schema()
WIDE_COLUMNS = [f.name for f in WIDE.fields]
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DecimalType, T.DoubleType, T.FloatType,
                 T.ShortType, T.ByteType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)
