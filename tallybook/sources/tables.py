"""Reading the stored tables and the ledger layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 23 ledger columns in the sheet's order.
LEDGER_COLUMNS = [
    "retailer_name", "store_code", "bill_no", "sale_at", "week", "fy", "stock_no",
    "brand", "style_code", "category_group", "sub_category", "size", "colour",
    "season", "slevees", "core", "fit", "mrp", "qty", "mrp_value", "discount",
    "bill_val", "ts",
]

LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS[:3]]
    + [
        T.StructField("sale_at", T.TimestampType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("fy", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LEDGER_COLUMNS[6:17]]
    + [
        T.StructField("mrp", MONEY),
        T.StructField("qty", T.IntegerType()),
        T.StructField("mrp_value", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("bill_val", MONEY),
        T.StructField("ts", T.TimestampType()),
    ]
)

# The fifteen fields of a sale submission, in form order.
SUBMISSION_FIELDS = [
    "retailer_name", "store_code", "brand", "style_code", "category_group",
    "sub_category", "size", "colour", "season", "slevees", "core", "fit",
    "mrp", "qty", "discount",
]

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in SUBMISSION_FIELDS]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: stored instants are UTC and every
    calendar figure is a UTC date."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored sales ledger."""
    return read_table(spark, root, "ledger")
