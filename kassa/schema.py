"""Table layouts, declared limits and the stored types of the retail model.

Dimensions link to facts by 36-character key strings; integer ids are source row numbers and are
never joined on. The limits below are the declared column sizes the loaders enforce.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CITIES = "t_cities"
BRANCHES = "t_branches"
PRODUCTS = "t_products"
SALES = "t_sales"
SALES_CSV_LINES = "sales_csv_lines"
EXPORT_CSV_LINES = "export_csv_lines"
TILL_SALES = "till_sales"
SALES_FEED = "sales_feed"

# Declared sizes: keys are varchar(36), branch texts varchar(50).
KEY_LENGTH = 36
BRANCH_TEXT_LENGTH = 50

# Declared id ranges: smallint for dimension ids, integer for sale ids.
SMALLINT_RANGE = (-32768, 32767)
INTEGER_RANGE = (-2147483648, 2147483647)

# Stored quantity is numeric(4,0): whole units within four digits.
QUANTITY_LIMIT = 9999

STORED_QUANTITY = DecimalType(4, 0)
STORED_PRICE = DecimalType(38, 10)
TOTAL_QUANTITY = DecimalType(19, 3)

CITY_COLUMNS = ("city_id", "city_key", "city_name")
BRANCH_COLUMNS = ("branch_id", "branch_key", "branch_name", "city_key", "short_name", "region")
PRODUCT_COLUMNS = ("product_id", "product_key", "product_name")
SALE_COLUMNS = ("sale_id", "sold_at", "branch_key", "product_key", "quantity", "price")

EXPORTED_SALES_SCHEMA = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("branch_key", StringType()),
        StructField("product_key", StringType()),
        StructField("quantity", DecimalType(9, 3)),
        StructField("price", DecimalType(12, 2)),
    ]
)

STORED_SALES_SCHEMA = StructType(
    [
        StructField("sale_id", LongType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("branch_key", StringType()),
        StructField("product_key", StringType()),
        StructField("quantity", STORED_QUANTITY),
        StructField("price", STORED_PRICE),
    ]
)

CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)
