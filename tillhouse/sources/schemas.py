"""Declared schemas of the source tables.

Raw tables are append-only: a nightly load appends each new or changed row with a ``loaded_at`` timestamp, so an id may
have many rows. An extract is a full snapshot of the table as of ``extracted_at``, with one state per id. Only the id
and the load or extract timestamp are guaranteed to be non-null.

Undeclared columns are never read, which keeps the PII in ``raw_users`` out of every job.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG_TYPE = LongType()
STRING_TYPE = StringType()
TIMESTAMP_TYPE = TimestampNTZType()
PRICE_TYPE = DecimalType(12, 4)

# Personally identifiable columns in raw_users. They must not appear in any stored table.
PII_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "street_address",
    "postal_code",
    "latitude",
    "longitude",
    "user_geom",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FULFILMENT_FIELDS = {
    "created_at": TIMESTAMP_TYPE,
    "shipped_at": TIMESTAMP_TYPE,
    "delivered_at": TIMESTAMP_TYPE,
    "returned_at": TIMESTAMP_TYPE,
}
_ORDER_FIELDS = {
    "order_id": LONG_TYPE,
    "user_id": LONG_TYPE,
    "status": STRING_TYPE,
    "num_of_item": LONG_TYPE,
    **_FULFILMENT_FIELDS,
}
_ITEM_FIELDS = {
    "id": LONG_TYPE,
    "order_id": LONG_TYPE,
    "user_id": LONG_TYPE,
    "product_id": LONG_TYPE,
    "status": STRING_TYPE,
    "sale_price": PRICE_TYPE,
    **_FULFILMENT_FIELDS,
}
_USER_FIELDS = {
    "id": LONG_TYPE,
    "age": LONG_TYPE,
    "gender": STRING_TYPE,
    "city": STRING_TYPE,
    "state": STRING_TYPE,
    "country": STRING_TYPE,
    "traffic_source": STRING_TYPE,
    "created_at": TIMESTAMP_TYPE,
}
_PRODUCT_FIELDS = {
    "id": LONG_TYPE,
    "name": STRING_TYPE,
    "brand": STRING_TYPE,
    "category": STRING_TYPE,
    "department": STRING_TYPE,
    "sku": STRING_TYPE,
    "cost": PRICE_TYPE,
    "retail_price": PRICE_TYPE,
}

RAW_SCHEMAS = {
    "raw_orders": _build_schema(**_ORDER_FIELDS, loaded_at=TIMESTAMP_TYPE),
    "raw_order_items": _build_schema(**_ITEM_FIELDS, loaded_at=TIMESTAMP_TYPE),
    "raw_users": _build_schema(**_USER_FIELDS, loaded_at=TIMESTAMP_TYPE),
    "raw_products": _build_schema(
        **_PRODUCT_FIELDS, distribution_center_id=LONG_TYPE, loaded_at=TIMESTAMP_TYPE
    ),
}

EXTRACT_SCHEMAS = {
    "order_extracts": _build_schema(**_ORDER_FIELDS, extracted_at=TIMESTAMP_TYPE),
    "user_extracts": _build_schema(**_USER_FIELDS, extracted_at=TIMESTAMP_TYPE),
    "product_extracts": _build_schema(**_PRODUCT_FIELDS, extracted_at=TIMESTAMP_TYPE),
}

SCHEMAS = RAW_SCHEMAS | EXTRACT_SCHEMAS
