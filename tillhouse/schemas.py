"""Schemas for retail documents, events, files and logs. All fields are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from keyword arguments, appended to the fields of ``base`` if given."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


CUSTOMER = struct_of(
    _id=TEXT,
    customer_id=LONG,
    customer_acct_num=LONG,
    first_name=TEXT,
    last_name=TEXT,
    customer_address=TEXT,
    customer_city=TEXT,
    customer_state_province=TEXT,
    customer_postal_code=INT,
    customer_country=TEXT,
    birthdate=TEXT,
    marital_status=TEXT,
    yearly_income=TEXT,
    gender=TEXT,
    total_children=INT,
    num_children_at_home=INT,
    education=TEXT,
    acct_open_date=TEXT,
    member_card=TEXT,
    occupation=TEXT,
    homeowner=TEXT,
)

PRODUCT = struct_of(
    _id=TEXT,
    product_id=LONG,
    product_brand=TEXT,
    product_name=TEXT,
    product_sku=LONG,
    product_retail_price=DOUBLE,
    product_cost=DOUBLE,
    product_weight=DOUBLE,
    recyclable=INT,
    low_fat=INT,
)

CONTACT = struct_of(_id=TEXT, customer_id=LONG, email=TEXT, phone=TEXT, extra=TEXT)

ORDER_EVENT = struct_of(
    order_id=TEXT,
    transaction_date=TEXT,
    stock_date=TEXT,
    product_id=LONG,
    customer_id=LONG,
    store_id=LONG,
    quantity=INT,
    unit_price=DOUBLE,
    event_timestamp=TEXT,
)

INVENTORY_EVENT = struct_of(
    event_id=TEXT,
    store_id=LONG,
    product_id=LONG,
    stock_level=INT,
    reorder_threshold=INT,
    restock_flag=BOOLEAN,
    event_timestamp=TEXT,
)

TILL_LINE = struct_of(
    transaction_id=TEXT,
    transaction_date=TEXT,
    store_id=LONG,
    product_id=LONG,
    customer_id=LONG,
    quantity=TEXT,
    product_price=TEXT,
)

TILL_EXPORT = struct_of(
    transaction_id=TEXT,
    store_id=LONG,
    product_id=LONG,
    customer_id=LONG,
    quantity=LONG,
    price=DOUBLE,
    transaction_date=TEXT,
)

RETURN_LINE = struct_of(
    return_date=TEXT,
    transaction_id=TEXT,
    store_id=LONG,
    product_id=LONG,
    quantity=TEXT,
    reason=TEXT,
)

STORE = struct_of(store_id=LONG, store_name=TEXT, store_region=TEXT, country=TEXT)

CALENDAR_DAY = struct_of(calendar_date=TEXT, fiscal_period=TEXT, holiday_name=TEXT)

MESSAGE = struct_of(
    msg_partition=INT,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    msg_key=BYTES,
    msg_value=BYTES,
    topic=TEXT,
)

LANDED_FILE = struct_of(
    file_name=TEXT, entity=TEXT, landed_at=TIMESTAMP, file_text=TEXT
)

AUDIT_ENTRY = struct_of(
    job_name=TEXT,
    logged_at=TIMESTAMP,
    status=TEXT,
    records_processed=LONG,
    error_message=TEXT,
)

COLLECTION_SCHEMAS = {"products": PRODUCT, "customers": CUSTOMER}
COLLECTION_KEYS = {"products": "product_id", "customers": "customer_id"}
EVENT_SCHEMAS = {"orders": ORDER_EVENT, "inventory": INVENTORY_EVENT}
