"""Declared schemas of the purchase tables and of the reports built from them."""

from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("expire_time_after_purchase", T.TimestampType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType([*PURCHASES_SCHEMA, T.StructField("delivery_id", T.LongType())])

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount_micros", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("paid_at", T.TimestampType()),
    ]
)

CASES_SCHEMA = T.StructType(
    [
        T.StructField("test_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("expire_time_after_purchase", T.TimestampType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("expected", T.TimestampType()),
    ]
)

SUITES_SCHEMA = T.StructType(
    [
        T.StructField("suite_id", T.LongType()),
        T.StructField("suite_name", T.StringType()),
        T.StructField("test_ids", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# One element of a case report's detail array.
INFO_ELEMENT = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("expire_time_after_purchase", T.TimestampType()),
        T.StructField("expected", T.TimestampType()),
        T.StructField("isFailed", T.BooleanType()),
    ]
)
INFO_TYPE = T.ArrayType(INFO_ELEMENT)

# One element of a per-key purchase array: the record the per-key transform reads.
PURCHASE_ELEMENT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.LongType()),
        T.StructField("expire_time_after_purchase", T.TimestampType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
