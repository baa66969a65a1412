"""Keyed temporal operators: as-of joins, previous/next row, latest per key.

Skew.  A per-key ordered scan is the natural plan for all of these, but a
window partitioned by key alone sends every row of a key to one task, and one
product may hold a third of all prices.  These operators therefore partition
by ``(key, time bucket)`` instead.  What crosses a bucket edge is carried by a
small summary with one row per non-empty ``(key, bucket)``: for an as-of join
the last dimension version before the bucket, for a previous/next-row scan the
last (first) row of the neighbouring bucket.  The summary is aggregated map
side before its shuffle and is scanned per key in bucket order, so its size is
bounded by ``keys x buckets``, never by rows.  ``bucket_ms`` trades summary
size against the size of the largest task.  Keys with too many rows in one
bucket can be split into ranges of equal row count instead (``ranges``).

Duplicates.  Redelivered rows repeat exactly.  Instead of a separate distinct
(one more shuffle of the largest table), copies are removed inside the keyed
window: a copy sorts next to its twin and is dropped when the neighbouring row
has the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.columns import MS_PER_DAY, floor_to
from tributary.operators.ranges import range_of

DEFAULT_BUCKET_MS = MS_PER_DAY

_B = "_bucket"
_SIDE = "_side"
_DIM = "_dim"


def _bucket(time: str, bucket_ms: int) -> Column:
    return (floor_to(time, bucket_ms) / F.lit(bucket_ms)).cast("long")


def asof_join(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    dim_cols: list[str],
    time: str = "created_at",
    seq: str = "seq",
    grace_ms: int | None = None,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    collapse_waiting: bool = False,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the dimension version current at its time.

    For every fact row, the version of the same ``key`` with the largest
    ``(time, seq)`` among versions with ``time`` at or before the fact's is
    ``immediate`` (a version and a fact at the same millisecond: the version
    counts as before).  With ``grace_ms`` set, a fact with no such version
    takes the latest version with time at most ``fact time + grace_ms`` and is
    ``deferred``; any other fact is an ``orphan``.  With ``collapse_waiting``,
    deferred and orphan facts that share key and time collapse to the one of
    largest ``seq``.

    Both inputs must have non-null ``key``, ``time`` and ``seq``; exact copies
    (same ``seq``) count once.  ``ranges``, from ``busy_ranges``, splits the
    busiest keys by row count instead of by fixed buckets.  Returns the fact columns, a struct column
    ``_dim`` (null for orphans) with ``time``, ``seq`` and ``dim_cols`` of the
    chosen version, and ``match_kind``.
    """
    if grace_ms is not None and grace_ms < 0:
        raise ValueError("grace_ms must not be negative")
    if grace_ms:
        bucket_ms = max(bucket_ms, grace_ms)
    fact_cols = facts.columns
    dim_fields = [time, seq, *dim_cols]

    def bucketed(df: DataFrame, *extra: Column) -> DataFrame:
        if ranges is None:
            return df.withColumn(_B, _bucket(time, bucket_ms))
        split = F.when(F.col("_starts").isNotNull(), range_of(F.col(time))).otherwise(_bucket(time, bucket_ms))
        return df.join(ranges, key, "left").select(*df.columns, split.alias(_B), *extra)

    f = bucketed(facts)
    d = bucketed(dims.select(key, *dim_fields))
    dim_struct = F.struct(*[F.col(c) for c in dim_fields])

    # Last version of every (key, bucket): partial aggregation map side.
    bucket_last = d.groupBy(key, _B).agg(F.max(dim_struct).alias(_DIM))
    # Buckets that hold facts, once each (also aggregated map side).
    fact_buckets = f.select(key, _B).distinct().withColumn(_DIM, F.lit(None).cast(bucket_last.schema[_DIM].dataType))
    # Carry: the last version of any earlier bucket, for each fact bucket.
    wk = Window.partitionBy(key).orderBy(_B, F.col(_DIM).isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        bucket_last.withColumn("_is_fact", F.lit(False))
        .unionByName(fact_buckets.withColumn("_is_fact", F.lit(True)))
        .withColumn("_carry", F.last(F.col(_DIM), ignorenulls=True).over(wk))
        .where(F.col("_is_fact") & F.col("_carry").isNotNull())
        .select(key, _B, F.col("_carry").alias(_DIM))
    )

    # One frame per (key, bucket): facts, versions, carried version and, for
    # the grace path, versions of the next bucket that lie within grace.
    null_facts = {c: F.lit(None).cast(facts.schema[c].dataType) for c in fact_cols if c != key}
    fact_rows = f.select(
        key, _B, F.col(time).alias("_t"), F.col(seq).alias("_s"), F.lit(1).alias(_SIDE),
        F.lit(None).cast(bucket_last.schema[_DIM].dataType).alias(_DIM),
        *[F.col(c).alias(f"_f_{c}") for c in fact_cols if c != key],
    )
    def dim_rows(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            key, _B, F.col(f"{_DIM}.{time}").alias("_t"), F.col(f"{_DIM}.{seq}").alias("_s"),
            F.lit(side).alias(_SIDE), F.col(_DIM),
            *[null_facts[c].alias(f"_f_{c}") for c in fact_cols if c != key],
        )
    frames = [fact_rows, dim_rows(d.select(key, _B, dim_struct.alias(_DIM)), 0), dim_rows(carry, 0)]
    if grace_ms:
        if ranges is None:
            ahead = (
                d.where(F.pmod(F.col(time), F.lit(bucket_ms)) < F.lit(grace_ms))
                .select(key, (F.col(_B) - 1).alias(_B), dim_struct.alias(_DIM))
            )
        else:
            # Ranges may be shorter than the grace period: a version is seen from
            # every range that begins within it.
            early = F.col(time) - F.lit(grace_ms)
            first = F.when(F.col("_starts").isNotNull(), range_of(early)).otherwise(
                F.floor(early / F.lit(bucket_ms)).cast("long"))
            ahead = (
                bucketed(dims.select(key, *dim_fields), first.alias("_first"))
                .where(F.col("_first") < F.col(_B))
                .select(key, F.explode(F.sequence("_first", F.col(_B) - 1)).alias(_B), dim_struct.alias(_DIM))
            )
        frames.append(dim_rows(ahead, 2))
    rows = frames[0]
    for other in frames[1:]:
        rows = rows.unionByName(other)

    w = Window.partitionBy(key, _B).orderBy("_t", _SIDE, "_s")
    known = F.when(F.col(_SIDE) == 0, F.col(_DIM))
    rows = rows.withColumn("_imm", F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_prev_s", F.lag("_s").over(w)).withColumn("_prev_side", F.lag(_SIDE).over(w))
    if grace_ms is not None:
        wr = Window.partitionBy(key, _B).orderBy("_t").rangeBetween(Window.unboundedPreceding, grace_ms)
        rows = rows.withColumn("_late", F.max(F.when(F.col(_SIDE) != 1, F.col(_DIM))).over(wr))
    facts_out = rows.where(
        (F.col(_SIDE) == 1)
        & ~(F.coalesce((F.col("_prev_s") == F.col("_s")) & (F.col("_prev_side") == 1), F.lit(False)))
    )
    if grace_ms is not None:
        kind = (
            F.when(F.col("_imm").isNotNull(), "immediate")
            .when(F.col("_late").isNotNull(), "deferred")
            .otherwise("orphan")
        )
        facts_out = facts_out.withColumn("match_kind", kind).withColumn(
            _DIM, F.coalesce(F.col("_imm"), F.col("_late"))
        )
        if collapse_waiting:
            wt = Window.partitionBy(key, _B, "_t")
            waiting_max = F.max(F.when(F.col("_imm").isNull(), F.col("_s"))).over(wt)
            facts_out = facts_out.withColumn("_wmax", waiting_max).where(
                F.col("_imm").isNotNull() | (F.col("_s") == F.col("_wmax")))
    else:
        facts_out = facts_out.withColumn("match_kind", F.when(F.col("_imm").isNotNull(), "immediate").otherwise("orphan"))
        facts_out = facts_out.withColumn(_DIM, F.col("_imm"))
    return facts_out.select(
        *[F.col(key) if c == key else F.col(f"_f_{c}").alias(c) for c in fact_cols],
        F.col(_DIM), F.col("match_kind"),
    )


def neighbour(
    df: DataFrame,
    key: str,
    cols: list[str],
    time: str = "created_at",
    seq: str = "seq",
    direction: str = "previous",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    name: str = "_nb",
) -> DataFrame:
    """Add struct column ``name`` holding ``time``, ``seq`` and ``cols`` of the
    previous (or next) row of the same key in ``(time, seq)`` order; null for
    the first (last) row.  Exact copies (same ``seq``) count once.  Rows need
    non-null ``key``, ``time`` and ``seq``."""
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    fields = [time, seq, *[c for c in cols if c not in (time, seq)]]
    all_cols = df.columns
    b = df.withColumn(_B, _bucket(time, bucket_ms))
    st = F.struct(*[F.col(c) for c in fields])
    agg = F.max(st) if direction == "previous" else F.min(st)
    summary = b.groupBy(key, _B).agg(agg.alias("_edge"))
    wk = Window.partitionBy(key).orderBy(_B)
    edge = F.lag("_edge") if direction == "previous" else F.lead("_edge")
    carry = summary.withColumn("_carry", edge.over(wk)).where(F.col("_carry").isNotNull())
    # A carried neighbour sorts before (after) every row of the bucket.
    carry_side = 0 if direction == "previous" else 2
    payload_types = {c: df.schema[c].dataType for c in all_cols}
    rows = b.select(*all_cols, _B, F.lit(1).alias(_SIDE), F.col(time).alias("_t"), F.col(seq).alias("_s"), st.alias("_row"))
    carried = carry.select(
        *[F.col(key) if c == key else F.lit(None).cast(payload_types[c]).alias(c) for c in all_cols],
        _B, F.lit(carry_side).alias(_SIDE),
        F.col(f"_carry.{time}").alias("_t"), F.col(f"_carry.{seq}").alias("_s"), F.col("_carry").alias("_row"),
    )
    w = Window.partitionBy(key, _B).orderBy("_t", _SIDE, "_s")
    if direction == "previous":
        nb = F.lag("_row").over(w)
    else:
        nb = F.lead("_row").over(w)
    out = rows.unionByName(carried).withColumn(name, nb)
    is_copy = F.coalesce(F.col(f"{name}.{seq}") == F.col(seq), F.lit(False))
    return out.where((F.col(_SIDE) == 1) & ~is_copy).select(*all_cols, name)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per ``keys``: ``cols`` of the row with the largest ``order``
    tuple.  Aggregated map side first, so a hot key costs one row per map task
    in the shuffle."""
    st = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    out = df.groupBy(*keys).agg(F.max(st).alias("_latest"))
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def validity_intervals(
    df: DataFrame, key: str, cols: list[str], time: str = "created_at", seq: str = "seq",
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """Each row valid from its ``time`` until the ``time`` of the next row of
    its key in ``(time, seq)`` order (``valid_to`` null for the last)."""
    out = neighbour(df, key, [], time, seq, "next", bucket_ms, "_next")
    return out.select(
        key, *[c for c in cols if c != key],
        F.col(time).alias("valid_from"), F.col(f"_next.{time}").alias("valid_to"),
    )
