"""Purchase orders, the sales ledger and the reports built on them.

A purchase request buys one unit of a product in a country.  The order takes
the product's name and price current at the request time (from the priced
products) and the country's tax rate current then; the tax rate is a
percentage.  Money is computed exactly in decimal and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.columns import AMOUNT_DECIMAL, cents, taxed_amount, utc_day
from tributary.operators.temporal import DEFAULT_BUCKET_MS, asof_join, latest_per_key
from tributary.sources.feeds import keyed

# Rate histories are per country and change rarely.  Up to this many rate
# versions are broadcast as validity intervals; beyond it the general keyed
# as-of join is used.
RATE_BROADCAST_MAX_ROWS = 200_000


def rate_intervals(tax_rates: DataFrame) -> DataFrame:
    """Distinct rate rows with a null amount skipped, as validity intervals
    [valid_from, valid_to) per country in (created_at, seq) order."""
    r = tax_rates.where(F.col("amount").isNotNull()).dropDuplicates(["seq"])
    w = Window.partitionBy("country_code").orderBy("created_at", "seq")
    return r.select(
        "country_code", F.col("amount").alias("tax_rate"), F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"),
    )


def with_tax_rate(requests: DataFrame, tax_rates: DataFrame, max_broadcast_rows: int = RATE_BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``tax_rate``: the country's rate row with the largest
    (created_at, seq) at or before the request's created_at.

    The rate table's size is checked first: when it is within
    ``max_broadcast_rows`` its intervals are broadcast and requests are never
    shuffled; otherwise both sides go through the keyed as-of join."""
    n_rates = tax_rates.where(F.col("amount").isNotNull()).count()
    if n_rates <= max_broadcast_rows:
        iv = rate_intervals(tax_rates)
        cond = (
            (requests["country_code"] == iv["country_code"])
            & (iv["valid_from"] <= requests["created_at"])
            & (iv["valid_to"].isNull() | (requests["created_at"] < iv["valid_to"]))
        )
        return requests.join(F.broadcast(iv), cond, "left").select(requests["*"], iv["tax_rate"])
    rates = tax_rates.where(F.col("amount").isNotNull()).select(
        "country_code", F.col("amount").alias("tax_rate"), "created_at", "seq")
    with_country = requests.where(F.col("country_code").isNotNull())
    joined = asof_join(with_country, rates, "country_code", ["tax_rate"])
    no_country = requests.where(F.col("country_code").isNull()).withColumn("tax_rate", F.lit(None).cast("double"))
    return joined.select(*requests.columns, F.col("_dim.tax_rate").alias("tax_rate")).unionByName(no_country)


def purchase_orders(priced: DataFrame, tax_rates: DataFrame, requests: DataFrame,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One order per distinct request (null product_id or created_at skipped).

    ``priced`` are priced product rows; only immediate and deferred ones carry
    a price."""
    req = keyed(requests).select("product_id", "country_code", "created_at", "seq")
    prices = priced.where(F.col("match_kind").isin("immediate", "deferred")).select(
        "product_id", F.col("name").alias("product_name"), F.col("amount").alias("amount_before_tax"),
        "created_at", "seq",
    )
    j = asof_join(req, prices, "product_id", ["product_name", "amount_before_tax"], bucket_ms=bucket_ms)
    orders = j.select(
        "seq", "product_id", "country_code", "created_at",
        F.col("_dim.product_name").alias("product_name"),
        F.col("_dim.amount_before_tax").alias("amount_before_tax"),
    )
    orders = with_tax_rate(orders, tax_rates)
    return orders.select(
        "seq", "product_id", "product_name", "country_code", "tax_rate", "amount_before_tax",
        taxed_amount("amount_before_tax", "tax_rate"), "created_at",
    )


def sales_ledger(orders: DataFrame) -> DataFrame:
    """Total taxed amount per (product_id, country_code), summed exactly in
    decimal; ``created_at`` is the latest order counted.  Orders without a
    taxed amount are left out."""
    o = orders.where(F.col("amount_after_tax").isNotNull())
    out = o.groupBy("product_id", "country_code").agg(
        F.sum(cents("amount_after_tax")).alias("_total"), F.max("created_at").alias("created_at"))
    return out.select("product_id", "country_code", F.col("_total").cast("double").alias("total_amount"), "created_at")


def unpriced_requests(orders: DataFrame) -> DataFrame:
    """Orders that could not be taxed, with the reason."""
    reason = (
        F.when(F.col("amount_before_tax").isNull() & F.col("tax_rate").isNull(), "no_price_no_rate")
        .when(F.col("amount_before_tax").isNull(), "no_price")
        .otherwise("no_rate")
    )
    return orders.where(F.col("amount_after_tax").isNull()).select(
        "seq", "product_id", "country_code", "created_at", reason.alias("reason"))


def orders_daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, priced orders, revenue and tax per country and UTC day."""
    priced = F.col("amount_after_tax").isNotNull()
    out = orders.groupBy("country_code", utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count("amount_after_tax").alias("n_priced"),
        F.sum(cents("amount_after_tax")).alias("_rev"),
        # decimal(20,2) - decimal(25,15) is exact at scale 15; wider inputs
        # would make Spark trim the scale of the difference.
        F.sum(F.when(priced, F.col("amount_after_tax").cast("decimal(20,2)")
                     - F.col("amount_before_tax").cast(AMOUNT_DECIMAL))).alias("_tax"),
    )
    return out.select(
        "country_code", "day", "n_orders", "n_priced",
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.col("_tax"), F.lit(0)).cast("double").alias("tax"),
    )


def top_products_per_country(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the largest sales total in each country (ties:
    smaller product_id first).  The ledger has one row per product and
    country, so each country's window is bounded by its product count."""
    w = Window.partitionBy("country_code").orderBy(F.desc("total_amount"), F.asc("product_id"))
    ranked = ledger.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "country_code", F.col("rank").cast("int"), "product_id", "total_amount")


def country_price_list(catalog: DataFrame, latest_prices: DataFrame, tax_rates: DataFrame,
                       max_broadcast_rows: int = RATE_BROADCAST_MAX_ROWS) -> DataFrame:
    """Every catalog product's current price in every country with a current
    rate, taxed.  The list is by definition products times countries; the
    rate side has one row per country, so once its size is checked it is
    broadcast to the products and the products are never shuffled for it."""
    rates = latest_per_key(tax_rates, ["country_code"], ["created_at", "seq"], ["amount"])
    rates = rates.select("country_code", F.col("amount").alias("tax_rate"))
    if rates.count() <= max_broadcast_rows:
        rates = F.broadcast(rates)
    items = catalog.select("product_id", "name").join(
        latest_prices.select("product_id", F.col("amount").alias("amount_before_tax")), "product_id")
    out = items.crossJoin(rates)
    return out.select(
        "product_id", "name", "country_code", "amount_before_tax", "tax_rate",
        taxed_amount("amount_before_tax", "tax_rate"),
    )
