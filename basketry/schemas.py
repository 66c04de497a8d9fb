"""Declared schemas of the stores, the topic and the exports.

Every reader passes one of these to Spark instead of inferring types, so a
malformed file fails loudly or yields nulls instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.LongType()
ITEMS = T.ArrayType(T.LongType(), containsNull=True)

STORE_LINES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

# The headerless CSV export: transaction id, product code, product name and,
# in newer exports, the brand.
SALES_CSV = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_code", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

BASKET_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_codes", ITEMS),
    ]
)

BASKETS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("product_codes", ITEMS),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

LATE_LINES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_code", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

RULE_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("antecedent", ITEMS),
        T.StructField("consequent", ITEMS),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
    ]
)

RULES = T.StructType([f for f in RULE_DOCS.fields if f.name != "doc_id"])

# One basket document as the topic carries it: a JSON array whose first element
# holds the basket.  Only the fields the jobs use are declared.
MESSAGE_ELEMENT = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("ProductCode", ITEMS),
    ]
)
MESSAGE_VALUE = T.ArrayType(MESSAGE_ELEMENT)

TABLES = {
    "store_lines": STORE_LINES,
    "products": PRODUCTS,
    "basket_docs": BASKET_DOCS,
    "messages": MESSAGES,
    "late_lines": LATE_LINES,
    "rule_docs": RULE_DOCS,
    "receipt_topic": MESSAGES,
}
