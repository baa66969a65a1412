"""Price enrichment over stored tables: the batch form of the streaming job.

Each price is joined to the product version current at its event time.  The
live job joins a price to the last product to *arrive*; over a stored history
the natural order is event time, so the batch form uses it, and approximates
the live job's wait for early prices with a grace period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ranges import RANGE_ROWS, busy_ranges
from tributary.operators.temporal import DEFAULT_BUCKET_MS, asof_join
from tributary.sources.feeds import keyed

PRICED_COLUMNS = [
    "seq", "product_id", "name", "amount", "product_created_at",
    "price_created_at", "created_at", "match_kind",
]


def connect_keyed(products: DataFrame, prices: DataFrame) -> DataFrame:
    """One tagged feed of product versions and prices, keyed by product_id.

    Distinct rows once; rows without a product_id cannot be keyed and are
    skipped.  ``seq`` is shared by both feeds, so it identifies a row."""
    p = products.where(F.col("product_id").isNotNull()).select(
        F.lit("product").alias("side"), "product_id", "name",
        F.lit(None).cast("double").alias("amount"), "created_at", "seq",
    )
    q = prices.where(F.col("product_id").isNotNull()).select(
        F.lit("price").alias("side"), "product_id", F.lit(None).cast("string").alias("name"),
        "amount", "created_at", "seq",
    )
    return p.unionByName(q).dropDuplicates(["seq"])


def priced_products(
    products: DataFrame,
    prices: DataFrame,
    grace_ms: int | None = 5000,
    collapse_waiting: bool = True,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Each price with the product version current at its time.

    ``immediate``: latest version (by created_at, then seq) at or before the
    price.  Otherwise ``deferred``: latest version at most ``grace_ms`` after
    it.  Otherwise ``orphan`` with null product fields.  Waiting (deferred or
    orphan) prices of one product and millisecond collapse to the largest seq,
    as a keyed buffer would hold them.  With ``grace_ms=None`` there is no
    wait: unmatched prices are returned with null product fields and
    ``match_kind`` orphan, and nothing collapses.

    Products with more than ``range_rows`` prices are split into time ranges of
    about that many rows, so that a busy day of one product isn't one task's.
    """
    facts = keyed(prices).select("product_id", "amount", "created_at", "seq")
    dims = keyed(products).select("product_id", "name", "created_at", "seq")
    j = asof_join(
        facts, dims, "product_id", ["name"], grace_ms=grace_ms, bucket_ms=bucket_ms,
        collapse_waiting=collapse_waiting and grace_ms is not None,
        ranges=busy_ranges(facts, "product_id", rows=range_rows),
    )
    return j.select(
        "seq", "product_id", F.col("_dim.name").alias("name"), "amount",
        F.col("_dim.created_at").alias("product_created_at"),
        F.col("created_at").alias("price_created_at"), "created_at", "match_kind",
    )


def enrich_asof(products: DataFrame, prices: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Plain as-of join: no grace, nothing collapses, unmatched prices keep
    null product fields."""
    return priced_products(products, prices, grace_ms=None, bucket_ms=bucket_ms).drop("match_kind")


def first_version_times(products: DataFrame) -> DataFrame:
    """When each product was first known: one row per product_id."""
    return keyed(products).groupBy("product_id").agg(F.min("created_at").alias("_first_at"))


def early_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Prices with no product version at or before their time, including
    prices whose product never appears.

    Only the first version of each product matters, so prices are joined to
    a one-row-per-product summary (AQE broadcasts it once it has measured it
    small, and splits the hot product's partition otherwise)."""
    first = first_version_times(products)
    p = keyed(prices).select("product_id", "amount", "created_at", "seq")
    early = (
        p.join(first, "product_id", "left")
        .where(F.col("_first_at").isNull() | (F.col("_first_at") > F.col("created_at")))
        .drop("_first_at")
    )
    return early.dropDuplicates(["seq"])


def dedup_early_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Early prices that share product and millisecond collapse to the one
    received last (largest seq)."""
    early = early_prices(products, prices)
    out = early.groupBy("product_id", "created_at").agg(F.max(F.struct("seq", "amount")).alias("_last"))
    return out.select("product_id", "created_at", F.col("_last.amount").alias("amount"), F.col("_last.seq").alias("seq"))
