"""Fixed schemas of the feeds and of the records the jobs produce.

Feeds are always read with these schemas: no inference, no evolution.  Field
names and order follow the record types of the commerce model.
"""

from pyspark.sql import types as T

PRODUCT = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("seq", T.LongType()),
])

PRICE = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("seq", T.LongType()),
])

TAX_RATE = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("seq", T.LongType()),
])

PURCHASE_REQUEST = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("seq", T.LongType()),
])

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

FEED_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

METRIC_LOG = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
])

METRIC_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("sender", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("metrics", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]))),
])

# Output record: a price joined to the product version chosen for it.
PRICED_PRODUCT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("product_created_at", T.LongType()),
    T.StructField("price_created_at", T.LongType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("match_kind", T.StringType()),
])

PURCHASE_ORDER = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("tax_rate", T.DoubleType()),
    T.StructField("amount_before_tax", T.DoubleType()),
    T.StructField("amount_after_tax", T.DoubleType()),
    T.StructField("created_at", T.LongType()),
])

SALES_LEDGER = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("created_at", T.LongType()),
])

# The typed feeds by table name.
FEEDS = {
    "products": PRODUCT,
    "prices": PRICE,
    "tax_rates": TAX_RATE,
    "purchase_requests": PURCHASE_REQUEST,
}

TABLES = {
    **FEEDS,
    "feed_records": FEED_RECORD,
    "metric_log": METRIC_LOG,
    "metric_batches": METRIC_BATCH,
}
