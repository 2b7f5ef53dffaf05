"""The order-line data model: column names, types and declared limits."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven order-line fields, in declared order.
ORDER_COLUMNS = (
    "order_id",
    "order_line_id",
    "order_ts",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "currency",
    "country",
    "status",
    "updated_at",
)

# The line key: one order line at one order time.
LINE_KEY = ("order_id", "order_line_id", "order_ts")

# Columns that break ties between versions of a line with the same
# updated_at, in the order they are compared.
TIE_BREAK_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "currency",
    "country",
    "status",
)

# Status values an order line may carry.
ALLOWED_STATUSES = ("completed", "cancelled", "pending")

# Declared character limits of the warehouse text columns.
TEXT_LIMITS = {"currency": 3, "country": 64, "status": 16}

ID_COLUMNS = ("order_id", "order_line_id", "customer_id", "product_id")
TIME_COLUMNS = ("order_ts", "updated_at")
TEXT_COLUMNS = ("currency", "country", "status")

# Types of the stored warehouse table.
ORDER_TYPES = {
    "order_id": T.LongType(),
    "order_line_id": T.LongType(),
    "order_ts": T.TimestampNTZType(),
    "customer_id": T.LongType(),
    "product_id": T.LongType(),
    "quantity": T.IntegerType(),
    "unit_price": T.DecimalType(12, 2),
    "currency": T.StringType(),
    "country": T.StringType(),
    "status": T.StringType(),
    "updated_at": T.TimestampNTZType(),
}

ORDER_SCHEMA = T.StructType([T.StructField(c, ORDER_TYPES[c], True) for c in ORDER_COLUMNS])

# Types of cleaned landing rows, before they are stored: amounts stay
# floating point until the row is accepted.
PARSED_TYPES = dict(ORDER_TYPES, quantity=T.DoubleType(), unit_price=T.DoubleType())

PARSED_SCHEMA = T.StructType([T.StructField(c, PARSED_TYPES[c], True) for c in ORDER_COLUMNS])

LINE_AMOUNT_TYPE = T.DecimalType(14, 2)
REVENUE_TYPE = T.DecimalType(38, 2)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("sales_date", T.DateType(), True),
        T.StructField("orders", T.LongType(), True),
        T.StructField("units_sold", T.LongType(), True),
        T.StructField("gross_revenue", REVENUE_TYPE, True),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
        T.StructField("version_id", T.StringType(), True),
        T.StructField("valid_from", T.TimestampNTZType(), True),
        T.StructField("valid_to", T.TimestampNTZType(), True),
    ]
)
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)

# Landing feed: one row per data line of a landed file, bound to the
# file's header by name, every field as text.
FEED_KEY = ("batch_id", "line_no")

CHECK_COLUMNS = ("check", "table_name", "column_name", "failures", "passed")
