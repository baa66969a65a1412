"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms: str | Column = "created_at") -> Column:
    """Epoch milliseconds as a timestamp (UTC instant)."""
    return F.timestamp_millis(col(ms))


def floor_to(ms: str | Column, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit_ms``, in exact
    integer arithmetic (also right for times before 1970)."""
    c = col(ms)
    return c - F.pmod(c, F.lit(unit_ms))


def epoch_seconds(ms: str | Column = "created_at") -> Column:
    """Epoch milliseconds to whole epoch seconds, rounded down."""
    return (floor_to(ms, MS_PER_SECOND) / F.lit(MS_PER_SECOND)).cast("long")


def utc_hour(ms: str | Column = "created_at") -> Column:
    return F.timestamp_millis(floor_to(ms, MS_PER_HOUR))


def utc_minute(ms: str | Column = "created_at") -> Column:
    return F.timestamp_millis(floor_to(ms, MS_PER_MINUTE))


def utc_day(ms: str | Column = "created_at") -> Column:
    """UTC calendar day of epoch milliseconds, independent of session time zone."""
    days = (floor_to(ms, MS_PER_DAY) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def timestamp_ms(ts: str | Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(col(ts))


def sanitize_path(c: str | Column, extra: str = "") -> Column:
    """Replace every code point outside ``A-Z a-z 0-9 _ -`` (plus ``extra``) by
    ``_``, one per code point, so a name can be a metric path segment.

    A table of the ASCII characters to replace is several times faster than a regular
    expression, which only names with other characters need."""
    kept = string.ascii_letters + string.digits + "_-" + extra
    replaced = "".join(ch for ch in map(chr, range(128)) if ch not in kept)
    allowed = "A-Za-z0-9_\\-" + "".join("\\" + ch for ch in extra)
    name = col(c)
    ascii_only = F.is_valid_utf8(name) & (F.octet_length(name) == F.length(name))
    return F.when(ascii_only, F.translate(name, replaced, "_" * len(replaced))).otherwise(
        F.regexp_replace(name, f"[^{allowed}]", "_"))


def value_text(c: str | Column) -> Column:
    """Text of a double that parses back to the same double."""
    return col(c).cast("string")


# Fixed-point types for money.  Prices arrive as unrounded doubles; the tax
# arithmetic runs on their shortest decimal form so that rounding half up is
# exact.  25+12+1 = 38 digits: the product never loses scale.
AMOUNT_DECIMAL = "decimal(25,15)"
RATE_DECIMAL = "decimal(12,6)"


def taxed_amount(amount: str | Column, rate_percent: str | Column) -> Column:
    """``amount * (100 + rate) / 100`` rounded half up to 2 decimals, computed
    exactly in decimal.  Null if either input is null."""
    product = col(amount).cast(AMOUNT_DECIMAL) * (
        F.lit(100).cast(RATE_DECIMAL) + col(rate_percent).cast(RATE_DECIMAL)
    )
    # x / 100 rounded half up to 2 places == round(x, 0) / 100.
    cents = F.round(product, 0).cast("decimal(38,0)")
    return (cents.cast("double") / F.lit(100.0)).alias("amount_after_tax")


def cents(c: str | Column) -> Column:
    """A money double as an exact decimal with 2 places (for exact sums)."""
    return col(c).cast("decimal(38,2)")


def keep_where(df, condition: Column, cols: list[str | Column]):
    """Rows of ``df`` where ``condition`` holds, with ``cols``.

    Written as an explode of a zero-or-one element array instead of a filter:
    a filter on a computed column is pushed below the projection that computes
    it, and an expensive expression (a JSON parse, a regular-expression split)
    would then run once per reference instead of once per row."""
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_kept")).select("_kept.*")
