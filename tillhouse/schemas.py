"""Declared schemas of the feeds, the dimensions and the fact table."""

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
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``, all nullable."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER = build_schema(
    order_id=BIGINT,
    customer_id=TEXT,
    customer_city=TEXT,
    product_id=TEXT,
    quantity=INT,
    order_date=DATE,
)
PRODUCT = build_schema(
    product_id=TEXT, product_name=TEXT, category=TEXT, unit_price=DOUBLE
)

VALIDITY = build_schema(effective_date=DATE, expiry_date=DATE, is_current=BOOLEAN)
DIM_PRODUCT = build_schema(build_schema(product_key=BIGINT), PRODUCT)
DIM_CUSTOMER = build_schema(customer_key=BIGINT, customer_id=TEXT, city=TEXT)
CUSTOMER_HISTORY = build_schema(DIM_CUSTOMER, build_schema(segment=TEXT), VALIDITY)
DIM_DATE = build_schema(date_key=BIGINT, date=DATE, year=INT, month=INT, day=INT)
FACT = build_schema(
    order_id=BIGINT,
    product_key=BIGINT,
    customer_key=BIGINT,
    date_key=BIGINT,
    quantity=INT,
    revenue=DOUBLE,
)

# Feeds have at-least-once delivery. ``feed_seq`` is the delivery sequence number (higher is newer),
# and rows that share it are exact duplicates.
ORDER_FEED = build_schema(ORDER, received_at=TimestampNTZType(), feed_seq=BIGINT)
PRODUCT_FEED = build_schema(PRODUCT, feed_seq=BIGINT)
CUSTOMER_FEED = build_schema(
    customer_id=TEXT,
    city=TEXT,
    segment=TEXT,
    changed_on=DATE,
    load_date=DATE,
    feed_seq=BIGINT,
)
ID_CHANGE_FEED = build_schema(
    old_customer_id=TEXT, new_customer_id=TEXT, feed_seq=BIGINT
)
FACT_FEED = build_schema(FACT, load_date=DATE, feed_seq=BIGINT)
ARCHIVED_LINES = build_schema(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

# Schema of Spark's ``binaryFile`` source, which only opens files if ``content`` is selected.
FILE_LISTING = build_schema(
    path=TEXT, modificationTime=TimestampType(), length=BIGINT, content=BinaryType()
)
