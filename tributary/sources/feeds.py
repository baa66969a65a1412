"""Typed readers of the four commerce feeds.

A feed is read with its fixed schema, split into valid rows and quarantined
rows (each with a reason), and deduplicated.  Redelivered records repeat their
row exactly, ``seq`` included, and ``seq`` is never null, so distinct rows are
distinct ``seq`` values: deduplicating on the single ``seq`` column gives the
same rows as a distinct over all columns, with a narrower shuffle key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import schemas
from tributary.config import configure
from tributary.functions.columns import event_time

# Columns that must be present for a row of each feed to be valid.
REQUIRED = {
    "products": ("product_id", "created_at"),
    "prices": ("product_id", "amount", "created_at"),
    "tax_rates": ("country_code", "amount", "created_at"),
    "purchase_requests": ("product_id", "country_code", "created_at"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (no inference)."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None,
                file_glob: str | None = None) -> DataFrame:
    """Read a folder of a feed's parquet files as a stream, with its fixed
    schema.  ``file_glob`` keeps only matching file names (a folder may hold
    several tables); ``max_files`` bounds how many new files one micro-batch
    takes, which paces the stream."""
    configure(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def table_pattern(tables_dir: str, name: str) -> str:
    """Everything that belongs to a table: ``<name>.parquet``, which is a file or
    a folder of part files, and any later ``<name>-<part>.parquet`` beside it."""
    return f"{tables_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"


def read_table_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The files that ``stream_table`` reads, as a batch DataFrame.  Fails if
    there are none."""
    configure(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_pattern(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of the tables folder as a stream, in the order its files arrive.
    Fails if the table has no file yet, rather than wait for one that was
    misspelt."""
    read_table_files(spark, tables_dir, name)
    return read_stream(spark, table_pattern(tables_dir, name), name, max_files)


def invalid_reason(feed: str) -> Column:
    """Why a row of ``feed`` is invalid, or null if it is valid."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED[feed]]
    return F.coalesce(*checks) if len(checks) > 1 else checks[0]


def split_valid(df: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    valid = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED[feed]]))
    quarantine = df.withColumn("reason", invalid_reason(feed)).where(F.col("reason").isNotNull())
    return valid, quarantine


def validated(df: DataFrame, feed: str, dedup: bool = True, with_event_time: bool = True) -> DataFrame:
    """Valid rows of ``feed``; distinct rows once; ``event_time`` added."""
    valid, _ = split_valid(df, feed)
    if dedup:
        valid = valid.dropDuplicates(["seq"])
    if with_event_time:
        valid = valid.withColumn("event_time", event_time("created_at"))
    return valid


def feed(spark: SparkSession, tables_dir: str, name: str, dedup: bool = True,
         with_event_time: bool = True) -> DataFrame:
    return validated(read_table(spark, tables_dir, name), name, dedup, with_event_time)


def product_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct product versions: product_id, name, created_at, seq, event_time.

    Names are kept exactly as delivered (null, empty, padded)."""
    return feed(spark, tables_dir, "products")


def price_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct price updates: product_id, amount, created_at, seq, event_time.

    Non-positive amounts are valid; ids keep stray spaces."""
    return feed(spark, tables_dir, "prices")


def tax_rate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct tax rate versions (amount is a percentage)."""
    return feed(spark, tables_dir, "tax_rates")


def purchase_request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid distinct purchase requests; unknown products and countries stay."""
    return feed(spark, tables_dir, "purchase_requests")


def quarantine(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Invalid rows of a feed with the reason they were rejected."""
    return split_valid(read_table(spark, tables_dir, name), name)[1]


def keyed(df: DataFrame, key: str = "product_id", time: str = "created_at") -> DataFrame:
    """Rows that have a key and a time: the input of every temporal join,
    which removes copies itself.  Rows with a null key or a null time cannot
    be placed and are skipped."""
    return df.where(F.col(key).isNotNull() & F.col(time).isNotNull())
