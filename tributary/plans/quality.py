"""Feed quality, redelivery, skew and lateness reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.config import shuffle_partitions
from tributary.operators import quality as ops
from tributary.sources.feeds import read_table

FEEDS = ["products", "prices", "tax_rates", "purchase_requests"]


def _feeds(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in names}


def _chunks(spark: SparkSession) -> int:
    # Enough seq ranges to give every task a share of the scan.
    return max(8, 2 * shuffle_partitions(spark))


def dedup_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once in the four typed feeds."""
    return ops.redeliveries(_feeds(spark, tables_dir, FEEDS))


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats, nulls, padded text, bad amounts and odd country codes per feed."""
    return ops.quality_report(_feeds(spark, tables_dir, FEEDS))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each product-keyed feed is on its busiest key."""
    return ops.key_skew(_feeds(spark, tables_dir, ["products", "prices", "purchase_requests"]))


def late_row_report(spark: SparkSession, tables_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Per feed and day: rows behind a watermark at arrival, worst lateness."""
    return ops.late_rows(_feeds(spark, tables_dir, FEEDS), delay_ms, _chunks(spark))


def event_time_watermark(spark: SparkSession, tables_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Each price with its event time, the watermark in force at its arrival
    and whether it was late."""
    return ops.watermark_flags(read_table(spark, tables_dir, "prices"), delay_ms, _chunks(spark))


def _union(cols: str, names: list[str], where: str = "TRUE") -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS feed, {cols} FROM {n} WHERE {where}" for n in names)


DEDUP_REDELIVERIES_SQL = f"""
SELECT feed, seq, count(*) AS copies FROM ({_union('seq', FEEDS)}) GROUP BY ALL HAVING count(*) > 1
"""

KEY_SKEW_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({_union('product_id, seq', ['products', 'prices', 'purchase_requests'],
                                           'product_id IS NOT NULL')})),
k AS (SELECT feed, product_id, count(*) AS c FROM d GROUP BY ALL)
SELECT feed, sum(c)::BIGINT AS n_rows, count(*) AS n_keys, arg_min(product_id, (-c, product_id::BLOB)) AS top_key,
       max(c) / sum(c) AS top_share
FROM k GROUP BY feed
"""

_MAXB = """(SELECT feed, seq, created_at,
       max(created_at) OVER (PARTITION BY feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
FROM (SELECT DISTINCT * FROM ({u}) WHERE created_at IS NOT NULL))"""

LATE_ROW_REPORT_SQL = f"""
SELECT feed, CAST(make_timestamp(created_at * 1000) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE created_at < mb - 5000) AS n_late,
       max(mb - created_at) FILTER (WHERE created_at < mb - 5000) AS max_lateness_ms
FROM {_MAXB.format(u=_union('seq, created_at', FEEDS))} GROUP BY ALL
"""

EVENT_TIME_WATERMARK_SQL = f"""
SELECT seq, make_timestamp(created_at * 1000) AS event_time, make_timestamp((mb - 5000) * 1000) AS watermark,
       coalesce(created_at < mb - 5000, false) AS is_late
FROM {_MAXB.format(u=_union('seq, created_at', ['prices']))}
"""


def _quality_sql() -> str:
    cols = {
        "products": ["product_id", "name", "created_at"],
        "prices": ["product_id", "amount", "created_at"],
        "tax_rates": ["country_code", "amount", "created_at"],
        "purchase_requests": ["product_id", "country_code", "created_at"],
    }
    parts = []
    for feed, cs in cols.items():
        checks = [f"(SELECT count(*) FROM {feed}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}))",
                  ]
        names = ["repeated"]
        d = f"(SELECT DISTINCT * FROM {feed})"
        for c in cs:
            names.append(f"null_{c}")
            checks.append(f"(SELECT count(*) FROM {d} WHERE {c} IS NULL)")
        for c in ops.FEED_STRING_COLUMNS[feed]:
            names.append(f"padded_{c}")
            checks.append(f"(SELECT count(*) FROM {d} WHERE regexp_matches({c}, '^\\s|\\s$'))")
        if feed in ("prices", "tax_rates"):
            names.append("nonpositive_amount")
            checks.append(f"(SELECT count(*) FROM {d} WHERE amount <= 0)")
        if feed in ("purchase_requests", "tax_rates"):
            names.append("noncanonical_country")
            checks.append(f"(SELECT count(*) FROM {d} WHERE NOT regexp_full_match(country_code, '[a-z]{{3}}'))")
        for n, c in zip(names, checks):
            parts.append(f"SELECT '{feed}' AS feed, '{n}' AS \"check\", CAST({c} AS BIGINT) AS n")
    return "\nUNION ALL\n".join(parts)


FEED_QUALITY_REPORT_SQL = _quality_sql()
