"""Column names, types and fixed vocabularies of the invoice data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight invoice columns, in the order reports and outputs use them.
INVOICE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "region",
]

# Landed lines carry two bookkeeping columns around the invoice columns.
LANDED_COLUMNS = ["source_file", *INVOICE_COLUMNS, "received_at"]

RAW_TYPES = {
    "source_file": T.StringType(),
    "invoice_no": T.StringType(),
    "stock_code": T.StringType(),
    "description": T.StringType(),
    "quantity": T.LongType(),
    "invoice_date": T.StringType(),
    "unit_price": T.DoubleType(),
    "customer_id": T.StringType(),
    "region": T.StringType(),
    "received_at": T.TimestampNTZType(),
}

# What the lines of one purchase share.  They stand together in every feed.
PURCHASE_COLUMNS = ["invoice_no", "invoice_date", "customer_id"]

# Columns derived on ingest.
DERIVED_COLUMNS = ["total_cost", "month", "year"]
LINE_COLUMNS = [*INVOICE_COLUMNS, *DERIVED_COLUMNS]
PREPARED_COLUMNS = [*LINE_COLUMNS, "transaction_type"]
FEATURE_COLUMNS = ["recency", "frequency", "monetary"]
SEGMENTED_COLUMNS = [*PREPARED_COLUMNS, *FEATURE_COLUMNS, "cluster"]

PREPARED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("transaction_type", T.StringType()),
    ]
)

# Columns whose null makes a line unusable for revenue work.
CRITICAL_COLUMNS = ["quantity", "unit_price", "customer_id", "total_cost"]
# Columns whose nulls are replaced by FILL_TEXT after the critical drop.
FILL_COLUMNS = ["description", "customer_id"]
FILL_TEXT = "unknown"

# Transaction types (the labels are Spanish, as the reports present them).
SALE = "ventas"
RETURN = "devoluciones"
OTHER = "otros"

# Stock codes that mark postage, fees, manual adjustments and similar
# non-product lines; matched exactly, lower case.
SPECIAL_STOCK_CODES = ["amazonfee", "post", "s", "pads", "cruk", "dcgssgirl", "m", "d", "dot"]

# Value tiers: gold, silver, bronze.
GOLD = "oro"
SILVER = "plata"
BRONZE = "bronce"
TIERS = [BRONZE, GOLD, SILVER]  # alphabetical, the column order of tier cross-tabs
# Fixed cluster-id naming used by stored models: 0 gold, 1 bronze, 2 silver.
TIER_BY_CLUSTER_ID = {0: GOLD, 1: BRONZE, 2: SILVER}

HOME_REGION = "United Kingdom"

# Text tokens that CSV uploads use for a missing value.
NULL_TOKENS = ["", "NA", "nan", "NULL", "N/A", "None"]

# Text tokens a raw invoice CSV scan reads as missing: the empty field and
# the default missing-value markers of common dataframe CSV readers.
RAW_CSV_NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The day-first invoice time format, as text: d/M/yyyy H:mm.
INVOICE_DATE_FORMAT = "d/M/yyyy H:mm"
# Timestamp text format used when writing prepared lines to CSV.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
