"""Metrics jobs: parsing the relay's line log, expanding metric sets, rollups,
dashboards' latest values, heartbeat gaps, and the points the enrichment
job's metrics tap sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.config import job_dir
from tributary.operators import metrics as ops
from tributary.operators.enrich import priced_products
from tributary.operators.temporal import neighbour
from tributary.sinks import graphite
from tributary.sinks.table import store_table, write_table
from tributary.sources.feeds import read_table

PRICED_PREFIX = "product_with_latest_price"


def parsed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_lines(read_table(spark, tables_dir, "metric_log"))[0]


def metric_log_parse(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Valid metric lines as points (duplicates kept). Other lines are stored with
    the reason, and counted by reason, below the checkpoint folder."""
    base = job_dir(spark, "metric_log_parse", run_id)
    bad = store_table(metric_log_quarantine(spark, tables_dir), f"{base}/quarantine")
    write_table(ops.quarantine_counts(bad), f"{base}/quarantine_counts")
    return parsed_points(spark, tables_dir)


def metric_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, with the reason."""
    return ops.parse_lines(read_table(spark, tables_dir, "metric_log"))[1]


def metric_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics messages expanded into single points."""
    return ops.expand_sets(read_table(spark, tables_dir, "metric_batches"))


def metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per path and second, rolled up per minute."""
    return ops.rollup(ops.last_per_second(parsed_points(spark, tables_dir)))


def metric_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every metric path."""
    return ops.latest(parsed_points(spark, tables_dir))


def heartbeat_gaps(spark: SparkSession, tables_dir: str, gap_s: int = 900) -> DataFrame:
    """Silences longer than ``gap_s`` between consecutive heartbeats of a path."""
    p = parsed_points(spark, tables_dir).where(F.col("path").startswith("jobs.heartbeat."))
    p = p.select("path", "epoch_s", F.col("epoch_s").alias("_tie"))
    nb = neighbour(p, "path", [], time="epoch_s", seq="_tie", direction="previous", bucket_ms=86_400, name="_prev")
    nb = nb.where(F.col("_prev").isNotNull())
    out = nb.select("path", F.col("_prev.epoch_s").alias("gap_start"), F.col("epoch_s").alias("gap_end"))
    out = out.withColumn("gap_s", F.col("gap_end") - F.col("gap_start"))
    return out.where(F.col("gap_s") > gap_s)


def metric_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 99th percentile per path and UTC hour."""
    return ops.value_quantiles(parsed_points(spark, tables_dir))


def priced_points(priced: DataFrame, prefix: str = PRICED_PREFIX, keep: tuple[str, ...] = ()) -> DataFrame:
    """A metric point for each priced row with a name and an amount, with the columns ``keep`` of the row."""
    p = priced.where(F.col("name").isNotNull() & F.col("amount").isNotNull())
    return ops.row_points(p, prefix, "name").select("seq", "path", "value", "epoch_s", "line", *keep)


def priced_product_metrics(spark: SparkSession, tables_dir: str, prefix: str = PRICED_PREFIX,
                           endpoint: str | None = None, run_id: str | None = None) -> DataFrame:
    """Send a metric point for each priced product row to ``endpoint`` (by default
    files below the checkpoint folder) and return the points."""
    base = job_dir(spark, "priced_product_metrics", run_id)
    priced = priced_products(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "prices"))
    points = store_table(priced_points(priced, prefix), f"{base}/points")
    graphite.send_points(points.select("path", "value", "epoch_s"), endpoint or f"file://{base}/lines")
    return points


def graphite_sink_df(spark: SparkSession, points: DataFrame, endpoint: str) -> DataFrame:
    """Send points to ``endpoint`` and, for a file endpoint, return the lines
    it received, parsed."""
    graphite.send_points(points, endpoint)
    if not endpoint.startswith("file://"):
        return points.select("path", "value", "epoch_s")
    folder = endpoint[len("file://"):]
    lines = spark.read.text(folder).select(F.col("value").alias("line"))
    parts = F.split("line", " ")
    return lines.select(parts[0].alias("path"), parts[1].cast("double").alias("value"),
                        parts[2].cast("long").alias("epoch_s"))


_PARSED = r"""(WITH t AS (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS tr FROM metric_log),
s AS (SELECT *, CASE WHEN tr = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(tr, '\s+') END AS tok FROM t)
SELECT tok[1] AS path, CAST(tok[2] AS DOUBLE) AS value, CAST(tok[3] AS BIGINT) AS epoch_s, received_at, sender
FROM s WHERE len(tok) = 3
  AND regexp_full_match(tok[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(tok[2] AS DOUBLE)) AND regexp_full_match(tok[3], '[0-9]{1,10}'))"""

METRIC_LOG_PARSE_SQL = f"SELECT * FROM {_PARSED}"

METRIC_SETS_SQL = r"""
WITH e AS (SELECT batch_id, epoch_s, sent_at, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS i
           FROM metric_batches),
k AS (SELECT * FROM e WHERE m.name IS NOT NULL AND m.value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY batch_id, m.name ORDER BY i DESC) = 1)
SELECT batch_id, regexp_replace(m.name, '[^A-Za-z0-9._\-]', '_', 'g') AS path, m.value AS value,
       coalesce(epoch_s, floor(epoch_us(sent_at) / 1000000)::BIGINT) AS epoch_s
FROM k
"""

METRIC_ROLLUP_SQL = f"""
WITH s AS (SELECT path, epoch_s, arg_max(value, (received_at, value)) AS value FROM {_PARSED} GROUP BY ALL)
SELECT path, make_timestamp((epoch_s - epoch_s % 60) * 1000000) AS minute_start, count(*) AS n,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM s GROUP BY ALL
"""

METRIC_LATEST_SQL = f"""
SELECT path, arg_max(value, (epoch_s, received_at, value)) AS value, max(epoch_s) AS epoch_s,
       arg_max(received_at, (epoch_s, received_at, value)) AS received_at
FROM {_PARSED} GROUP BY path
"""

HEARTBEAT_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT path, epoch_s FROM {_PARSED} WHERE starts_with(path, 'jobs.heartbeat.')),
g AS (SELECT path, lag(epoch_s) OVER (PARTITION BY path ORDER BY epoch_s) AS gap_start, epoch_s AS gap_end FROM d)
SELECT path, gap_start, gap_end, gap_end - gap_start AS gap_s FROM g WHERE gap_end - gap_start > 900
"""


def _priced_points_sql() -> str:
    from tributary.plans.enrichment import PRICED_PRODUCTS_BATCH_SQL
    return rf"""
WITH p AS ({PRICED_PRODUCTS_BATCH_SQL}),
m AS (SELECT seq, '{PRICED_PREFIX}.' || regexp_replace(name, '[^A-Za-z0-9_\-]', '_', 'g') AS path,
             amount AS value, floor(created_at / 1000)::BIGINT AS epoch_s
      FROM p WHERE name IS NOT NULL AND amount IS NOT NULL)
SELECT *, path || ' ' || CAST(value AS VARCHAR) || ' ' || CAST(epoch_s AS VARCHAR) AS line FROM m
"""


PRICED_PRODUCT_METRICS_SQL = _priced_points_sql()


def metric_path_collisions(spark: SparkSession, tables_dir: str, prefix: str = PRICED_PREFIX) -> DataFrame:
    """Metric paths on which the prices of several products mix, because a path is
    made from the product's name: each product on such a path, with its points."""
    priced = priced_products(read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "prices"))
    named = priced.where(F.col("name").isNotNull() & F.col("amount").isNotNull())
    points = ops.row_points(named, prefix, "name")
    counts = points.groupBy("path", "product_id").agg(F.count(F.lit(1)).alias("n_points"))
    mixed = counts.groupBy("path").agg(F.count(F.lit(1)).alias("n_products")).where("n_products > 1")
    return counts.join(mixed, "path").select("path", "product_id", "n_points", "n_products")


METRIC_PATH_COLLISIONS_SQL = f"""
WITH m AS ({PRICED_PRODUCT_METRICS_SQL}), p AS (SELECT DISTINCT seq, product_id FROM prices)
SELECT path, product_id, count(*) AS n_points, count(*) OVER (PARTITION BY path) AS n_products
FROM m JOIN p USING (seq) GROUP BY path, product_id
QUALIFY count(*) OVER (PARTITION BY path) > 1
"""
