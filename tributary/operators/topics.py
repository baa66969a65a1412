"""Topic messages: decoding raw records into typed feed rows, encoding rows
as records, and reports over a topic's messages.

Values are parsed once into Spark's VARIANT type.  Its per-field type
(``schema_of_variant``) tells a JSON string from a number or an integer, so a
field of the wrong JSON type is rejected instead of being coerced, all inside
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.columns import keep_where, timestamp_ms, utc_day, utc_hour

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Fields each feed topic's JSON object holds, with their JSON types.
TOPIC_FIELDS = {
    "prices": {"product_id": "string", "amount": "number", "created_at": "integer"},
    "products": {"product_id": "string", "name": "string_or_null", "created_at": "integer"},
    "purchase_requests": {"product_id": "string", "country_code": "string", "created_at": "integer"},
    "tax_rates": {"country_code": "string", "amount": "number", "created_at": "integer"},
}
# Topics whose null value is a deletion marker for the key.
DELETABLE = {"products": "product_id", "tax_rates": "country_code"}
TYPED_COLUMNS = ["product_id", "country_code", "name", "amount", "created_at"]
TYPED_SPARK = {"product_id": "string", "country_code": "string", "name": "string", "amount": "double",
               "created_at": "bigint"}


def parsed(value: str | Column = "value") -> Column:
    """The message value as VARIANT; null if it is not valid JSON."""
    c = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(c.cast("string"))


def _vtype(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field_ok(v: Column, field: str, kind: str) -> Column:
    """The JSON object ``v`` holds ``field`` with JSON type ``kind``."""
    t = _vtype(v, field)
    if kind == "string":
        ok = t == "STRING"
    elif kind == "string_or_null":
        ok = t.isin("STRING", "VOID")
    elif kind == "integer":
        ok = t.isin(*INTEGER_TYPES)
    elif kind == "number":
        ok = t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    else:
        raise ValueError(kind)
    return F.coalesce(ok, F.lit(False))


def typed_field(v: Column, field: str, kind: str) -> Column:
    """The field's value if it has JSON type ``kind``, else null."""
    spark_type = {"string": "string", "string_or_null": "string", "integer": "bigint", "number": "double"}[kind]
    return F.when(field_ok(v, field, kind), F.try_variant_get(v, f"$.{field}", spark_type))


def key_text(c: str = "key") -> Column:
    return F.col(c).cast("string")


def replay_prices(records: DataFrame) -> DataFrame:
    """Every message of topic ``prices`` (retries included) with its typed
    price fields; a field that is missing or of another JSON type is null."""
    r = records.where(F.col("topic") == "prices").withColumn("_v", parsed())
    v = F.when(is_object(F.col("_v")), F.col("_v"))
    fields = TOPIC_FIELDS["prices"]
    return r.select(
        "partition", "offset", "timestamp", key_text().alias("key"),
        *[typed_field(v, f, k).alias(f) for f, k in fields.items()],
    )


def decode_feed_records(records: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into typed rows, beside the columns to ``keep``, and
    quarantined messages.

    A message is valid when its value is a JSON object holding its topic's
    fields with the right JSON types; extra fields are ignored.  A null value
    on a deletable topic is a deletion of its key.  Everything else is
    quarantined with its raw value and a reason."""
    r = records.withColumn("_v", parsed())
    v = F.col("_v")
    null_value = F.col("value").isNull()
    deletable = F.col("topic").isin(*DELETABLE)
    reason = F.when(null_value & ~deletable, "null_value").when(null_value, None)
    reason = reason.when(~F.col("topic").isin(*TOPIC_FIELDS), "unknown_topic")
    reason = reason.when(v.isNull(), "not_json").when(~is_object(v), "not_an_object")
    for topic, fields in TOPIC_FIELDS.items():
        for field, kind in fields.items():
            reason = reason.when((F.col("topic") == topic) & ~field_ok(v, field, kind), f"bad_{field}")
    r = r.withColumn("_reason", reason)

    def typed(col: str) -> Column:
        out = None
        for topic, fields in TOPIC_FIELDS.items():
            if col in fields:
                e = typed_field(v, col, fields[col])
                out = F.when(F.col("topic") == topic, e) if out is None else out.when(F.col("topic") == topic, e)
        return out

    def deleted(col: str) -> Column:
        for topic, key_col in DELETABLE.items():
            if key_col == col:
                return F.when(F.col("topic") == topic, key_text())
        return F.lit(None)

    is_delete = null_value & deletable
    cols = [F.when(is_delete, deleted(c)).otherwise(typed(c)).cast(TYPED_SPARK[c]).alias(c) for c in TYPED_COLUMNS]
    typed_rows = keep_where(r, F.col("_reason").isNull(),
                            ["topic", "partition", "offset", *cols, is_delete.alias("is_delete"), *keep])
    quarantine = keep_where(r, F.col("_reason").isNotNull(), [
        "topic", "partition", "offset", F.col("value").alias("raw_value"), F.col("_reason").alias("reason")])
    return typed_rows, quarantine


def to_records(df: DataFrame, key: str, fields: list[str], topic: str | None = None,
               time_header: str | None = "created_at", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows as topic records, beside the columns to ``keep``: ``key`` as UTF-8 bytes, the ``fields`` as a
    UTF-8 JSON object (nulls written as JSON null) and, if ``time_header`` is
    set, one header carrying that column's decimal text (no header when it is
    null)."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    cols = [F.col(key).cast("binary").alias("key"), value.cast("binary").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    if time_header:
        header = F.struct(F.lit(time_header).alias("key"), F.col(time_header).cast("string").cast("binary").alias("value"))
        empty = F.array().cast("array<struct<key:string,value:binary>>")
        cols.append(F.when(F.col(time_header).isNotNull(), F.array(header)).otherwise(empty).alias("headers"))
    return df.select(*cols, *keep)


def from_records(records: DataFrame, schema: str) -> DataFrame:
    """Decode the JSON values of records written by :func:`to_records`."""
    return records.select(F.from_json(F.col("value").cast("string"), schema).alias("_r")).select("_r.*")


def latest_per_key(records: DataFrame) -> DataFrame:
    """The compacted view of topics: for each topic and key (byte for byte),
    the message with the largest offset; a null value deletes the key.
    Aggregated map side, so a hot key costs one row per map task."""
    r = records.where(F.col("key").isNotNull())
    last = r.groupBy("topic", "key").agg(F.max(F.struct("offset", "partition", "timestamp", "value")).alias("_m"))
    last = last.where(F.col("_m.value").isNotNull())
    return last.select(
        "topic", key_text().alias("key"), F.col("_m.value").cast("string").alias("value"),
        F.col("_m.partition").alias("partition"), F.col("_m.offset").alias("offset"),
        F.col("_m.timestamp").alias("timestamp"))


def schema_drift(records: DataFrame) -> DataFrame:
    """Messages per topic, kind ('null', 'object', 'invalid') and the sorted
    set of top-level field names of objects."""
    v = parsed()
    kind = F.when(F.col("value").isNull(), "null").when(is_object(v), "object").otherwise("invalid")
    fields = F.when(kind == "object", F.array_sort(F.array_distinct(F.json_object_keys(F.col("value").cast("string")))))
    return records.select("topic", kind.alias("kind"), fields.alias("fields")).groupBy("topic", "kind", "fields").agg(
        F.count(F.lit(1)).alias("n"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Producer retries: the same key and value (byte for byte) written at
    more than one offset of a partition."""
    r = records.where(F.col("value").isNotNull())
    g = r.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("topic", "partition", key_text().alias("key"), "first_offset",
                                               "last_offset", "copies")


def partition_skew(records: DataFrame) -> DataFrame:
    """Messages, distinct keys, share of the topic and the busiest key's share
    per topic partition.  Counts per key are combined map side first."""
    per_key = records.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("_c"))
    per_part = per_key.groupBy("topic", "partition").agg(
        F.sum("_c").alias("n"), F.count("key").alias("n_keys"),
        F.max(F.when(F.col("key").isNotNull(), F.col("_c"))).alias("_top"))
    topic_total = F.sum("n").over(Window.partitionBy("topic"))
    return per_part.select(
        "topic", "partition", "n", "n_keys", (F.col("n") / topic_total).alias("share"),
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("n")).alias("top_key_share"))


def with_lag(records: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object with an integer created_at, with
    ``lag_ms`` = message timestamp minus created_at."""
    r = records.select("topic", "timestamp", parsed().alias("_v"))
    v = F.col("_v")
    r = r.select("topic", "timestamp", F.when(is_object(v), typed_field(v, "created_at", "integer")).alias("_created"))
    return keep_where(r, F.col("_created").isNotNull(), [
        "topic", "timestamp", (timestamp_ms("timestamp") - F.col("_created")).alias("lag_ms")])


def lag_stats(records: DataFrame) -> DataFrame:
    r = with_lag(records)
    return r.groupBy("topic", utc_hour(timestamp_ms("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"))


def lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    r = with_lag(records)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    out = r.groupBy("topic", utc_day(timestamp_ms("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("topic", "day", "n", F.col("_q")[0].alias("p50_lag_ms"), F.col("_q")[1].alias("p99_lag_ms"))
