"""The bucketed temporal operators against brute force on small random
inputs, with buckets a few milliseconds wide so that carries across bucket
edges, grace look-ahead into the next bucket, equal times, copies and a
dominant key all occur.  The rows are made up for the test."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import ranges
from tributary.operators.prices import moving_average
from tributary.operators.temporal import asof_join, neighbour

FACT = "k string, t long, seq long, v double"
DIM = "k string, t long, seq long, name string"

keys = st.sampled_from(["a", "a", "a", "b", "c"])  # "a" is the busy key


@st.composite
def tables(draw):
    n_dims = draw(st.integers(0, 12))
    n_facts = draw(st.integers(1, 20))
    seqs = iter(draw(st.permutations(range(1, n_dims + n_facts + 1))))
    dims = [(draw(keys), draw(st.integers(0, 60)), next(seqs), draw(st.sampled_from(["x", "y", None])))
            for _ in range(n_dims)]
    facts = [(draw(keys), draw(st.integers(0, 60)), next(seqs), draw(st.floats(-5, 5, allow_nan=False)))
             for _ in range(n_facts)]
    if facts and draw(st.booleans()):
        facts.append(facts[0])  # a redelivered copy
    return dims, facts


def brute_asof(dims, facts, grace):
    out = {}
    for k, t, seq, v in set(facts):
        before = [d for d in dims if d[0] == k and d[1] <= t]
        if before:
            d = max(before, key=lambda d: (d[1], d[2]))
            out[seq] = (d[2], "immediate")
            continue
        later = [d for d in dims if d[0] == k and d[1] <= t + grace] if grace is not None else []
        out[seq] = (max(later, key=lambda d: (d[1], d[2]))[2], "deferred") if later else (None, "orphan")
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables(), grace=st.sampled_from([None, 0, 3, 7]), bucket=st.sampled_from([5, 10, 1000]))
def test_asof_join_equals_brute_force(spark, data, grace, bucket):
    dims, facts = data
    f = spark.createDataFrame(facts, FACT)
    d = spark.createDataFrame(dims, DIM)
    j = asof_join(f, d, "k", ["name"], time="t", seq="seq", grace_ms=grace, bucket_ms=bucket)
    got = {r["seq"]: (r["_dim"]["seq"] if r["_dim"] else None, r["match_kind"]) for r in j.collect()}
    assert len(got) == len(j.collect())
    assert got == brute_asof(dims, facts, grace)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables(), bucket=st.sampled_from([5, 10, 1000]), direction=st.sampled_from(["previous", "next"]))
def test_neighbour_equals_brute_force(spark, data, bucket, direction):
    _, facts = data
    df = spark.createDataFrame(facts, FACT)
    got = {r["seq"]: (r["_nb"]["seq"] if r["_nb"] else None)
           for r in neighbour(df, "k", ["v"], time="t", seq="seq", direction=direction, bucket_ms=bucket).collect()}
    rows = sorted(set(facts), key=lambda r: (r[0], r[1], r[2]))
    want = {}
    for i, r in enumerate(rows):
        j = i - 1 if direction == "previous" else i + 1
        want[r[2]] = rows[j][2] if 0 <= j < len(rows) and rows[j][0] == r[0] else None
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables(), grace=st.sampled_from([None, 0, 3, 7, 30]))
def test_asof_join_over_ranges_equals_brute_force(spark, data, grace):
    """Ranges of three rows are often shorter than the grace period."""
    dims, facts = data
    f, d = spark.createDataFrame(facts, FACT), spark.createDataFrame(dims, DIM)
    split = ranges.busy_ranges(f, "k", "t", rows=3)
    rows = asof_join(f, d, "k", ["name"], time="t", seq="seq", grace_ms=grace, bucket_ms=10, ranges=split).collect()
    got = {r["seq"]: (r["_dim"]["seq"] if r["_dim"] else None, r["match_kind"]) for r in rows}
    assert len(got) == len(rows)
    assert got == brute_asof(dims, facts, grace)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables(), window=st.sampled_from([1, 5, 10, 1000]))
def test_moving_average_equals_brute_force(spark, data, window):
    facts = set(data[1])
    df = spark.createDataFrame(sorted(facts), "product_id string, created_at long, seq long, amount double")
    got = {r["seq"]: (r["product_id"], r["created_at"], r["amount"], r["avg_1h"], r["n_1h"]) for r in moving_average(df, window).collect()}
    assert len(got) == len(facts)
    for k, t, seq, v in facts:
        near = [f[3] for f in facts if f[0] == k and t - window < f[1] <= t]
        assert got[seq] == (k, t, v, pytest.approx(sum(near) / len(near), abs=1e-9), len(near))


def test_moving_average_reads_each_price_of_a_window_once(spark):
    """A frame with a moving start is added up again for every row, which is
    quadratic in the prices of a busy hour."""
    df = spark.createDataFrame([("a", 1, 1, 2.0)], "product_id string, created_at long, seq long, amount double")
    plan = moving_average(df)._jdf.queryExecution().optimizedPlan().toString()
    frames = plan.count("specifiedwindowframe(")
    assert frames and frames == plan.count("Frame, unboundedpreceding$(), currentrow$()")


def test_ranges_of_a_busy_day_are_even(spark):
    """Half of all rows have one key and lie in one hour of a day, most of them in its last minutes."""
    hour = 3_600_000
    busy = spark.range(40_000).selectExpr("'busy' k", f"bigint({hour} * sqrt(id / 40000)) t")
    others = spark.range(40_000).selectExpr("string(id % 400) k", f"id * {hour} t")
    df = busy.union(others)
    split = ranges.busy_ranges(df, "k", "t", rows=500)
    assert [r.k for r in split.collect()] == ["busy"]
    sizes = sorted(r["count"] for r in df.join(split, "k").groupBy(ranges.range_of(F.col("t"))).count().collect())
    assert len(sizes) == 80 and sizes[-1] < 3 * sizes[40]
    assert ranges.busy_ranges(df, "k", "t") is None
