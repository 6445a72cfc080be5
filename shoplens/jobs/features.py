"""Buyer features, the repeat-purchase model and feature drift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.inputs import SILVER_SQL, silver
from shoplens.operators import features, models, monitoring
from shoplens.plans import registry
from shoplens.plans.tables import table_location
from shoplens.session import checkpoint_root, new_workspace

MODEL_VERSION = "repurchase-spark-lr"
DRIFT_BASELINE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DRIFT_CURRENT = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
DRIFT_FEATURES = ("recency_days", "frequency", "monetary")


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer recency, frequency and monetary value with 1-5 quintile scores."""
    return features.rfm_features(silver(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, spend and mean recency per RFM score cell."""
    return features.rfm_segments(features.rfm_features(silver(spark, data_dir)))


def purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-buyer mean order value, repeat flag and mean days between orders."""
    return features.purchase_features(silver(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer features before the cutoff, labelled by a purchase within 30 days after it."""
    return features.training_set(silver(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features standardised with train-split statistics."""
    return features.scale_features(features.training_set(silver(spark, data_dir)))


def train_model(spark: SparkSession, data_dir: str, version: str) -> tuple[str, DataFrame]:
    """Trains on the events in ``data_dir`` and stores the model with its parameters and metrics; returns its place and the metrics."""
    training = features.training_set(silver(spark, data_dir))
    model = models.fit_repurchase_model(training)
    location = table_location(new_workspace(spark, "repurchase-model"), "models", version)
    models.save_model(model, location, models.holdout_quality(model, training))
    return location, spark.read.parquet(f"{location}/metrics").select("split", "rows", "positives", "auc")


def fit_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the repeat-purchase classifier on the train split; rows, positives and AUC per split.

    The model, its parameters and these metrics are persisted together, and batch scoring uses it from then on.
    """
    location, metrics = train_model(spark, data_dir, MODEL_VERSION)
    registry.add_model(spark, data_dir, MODEL_VERSION, location, promoted=True)
    return metrics


def score_batch(spark: SparkSession, data_dir: str, as_of: dt.datetime = features.DEFAULT_AS_OF) -> DataFrame:
    """Scores every buyer with a purchase before ``as_of`` and stores the predictions.

    Uses the live model of the same folder, and trains one only if there is none.
    """
    if not registry.live_model(spark, data_dir):
        fit_repurchase_model(spark, data_dir)
    version, location = registry.live_model(spark, data_dir)
    rows = features.training_set(silver(spark, data_dir), cutoff=as_of)
    predictions_at = new_workspace(spark, "repurchase-predictions")
    models.score_batch(models.load_model(location), rows, version).write.parquet(predictions_at)
    return spark.read.parquet(predictions_at).select("user_id", "probability")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of recency, frequency and monetary value between two as-of dates."""
    events = silver(spark, data_dir)
    checkpoint_root(spark)
    # Each side is read by several jobs (quantiles, counts, bins): materialise
    # its one row per buyer once in the shared checkpoint folder.
    base = features.buyer_orders(events, DRIFT_BASELINE).select("recency_days", F.col("orders").alias("frequency"), "monetary").checkpoint()
    current = features.buyer_orders(events, DRIFT_CURRENT).select("recency_days", F.col("orders").alias("frequency"), "monetary").checkpoint()
    return monitoring.feature_drift(base, current, DRIFT_FEATURES)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).


def _buyers_sql(as_of: str, name: str) -> str:
    return f""",
{name}_orders AS (
  SELECT user_id, user_session, event_time, SUM(price) AS value
  FROM silver WHERE event_type = 'purchase' AND event_time < TIMESTAMP '{as_of}' GROUP BY ALL
),
{name} AS (
  SELECT user_id, MIN(event_time) AS first_order, MAX(event_time) AS last_order, COUNT(*) AS orders,
         ROUND(SUM(value), 2) AS monetary,
         CAST(datediff('day', CAST(MAX(event_time) AS DATE), CAST(TIMESTAMP '{as_of}' AS DATE)) AS INTEGER) AS recency_days
  FROM {name}_orders GROUP BY user_id
)"""


def _score_sql(value: str, cuts: str, higher_is_better: bool) -> str:
    above = " + ".join(f"CAST({value} > {cuts}[{i}] AS INTEGER)" for i in range(1, 5))
    return f"CAST({'1 + ' if higher_is_better else '5 - '}({above}) AS INTEGER)"


RFM_FEATURES_SQL = "WITH" + SILVER_SQL + _buyers_sql("2024-05-01 00:00:00", "buyers") + f""",
cuts AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(orders, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
  FROM buyers
)
SELECT user_id, recency_days, CAST(orders AS BIGINT) AS frequency, monetary,
       {_score_sql("recency_days", "r", False)} AS r_score,
       {_score_sql("orders", "f", True)} AS f_score,
       {_score_sql("monetary", "m", True)} AS m_score
FROM buyers, cuts"""

RFM_SEGMENTS_SQL = f"""
WITH rfm AS ({RFM_FEATURES_SQL})
SELECT r_score, f_score, m_score, CAST(COUNT(*) AS BIGINT) AS buyers, ROUND(SUM(monetary), 2) AS monetary,
       AVG(recency_days) AS avg_recency_days
FROM rfm GROUP BY ALL"""

PURCHASE_FEATURES_SQL = "WITH" + SILVER_SQL + _buyers_sql("2024-05-01 00:00:00", "buyers") + """
SELECT user_id, CAST(orders AS BIGINT) AS orders, monetary / orders AS avg_order_value, orders > 1 AS is_repeat,
       CASE WHEN orders > 1 THEN ((epoch(last_order) - epoch(first_order)) / 86400.0) / (orders - 1) END AS avg_days_between
FROM buyers"""

TRAINING_SET_SQL = "WITH" + SILVER_SQL + _buyers_sql("2024-03-01 00:00:00", "buyers") + """,
later AS (
  SELECT DISTINCT user_id FROM silver
  WHERE event_type = 'purchase' AND event_time >= TIMESTAMP '2024-03-01 00:00:00'
    AND event_time < TIMESTAMP '2024-03-01 00:00:00' + INTERVAL 30 DAY
)
SELECT b.user_id, b.recency_days, CAST(b.orders AS BIGINT) AS frequency, b.monetary,
       b.monetary / b.orders AS avg_order_value,
       CASE WHEN b.orders > 1 THEN ((epoch(b.last_order) - epoch(b.first_order)) / 86400.0) / (b.orders - 1) END AS avg_days_between,
       CAST(CASE WHEN l.user_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label,
       CASE WHEN ('0x' || substr(md5(b.user_id), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM buyers b LEFT JOIN later l USING (user_id)"""

SCALE_FEATURES_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
s AS (
  SELECT avg(recency_days) AS m1, stddev_samp(recency_days) AS s1, avg(frequency) AS m2, stddev_samp(frequency) AS s2,
         avg(monetary) AS m3, stddev_samp(monetary) AS s3, avg(avg_order_value) AS m4, stddev_samp(avg_order_value) AS s4
  FROM t WHERE split = 'train'
)
SELECT user_id,
       CASE WHEN s1 = 0 THEN CASE WHEN recency_days IS NOT NULL THEN 0.0 END ELSE (recency_days - m1) / s1 END AS z_recency_days,
       CASE WHEN s2 = 0 THEN CASE WHEN frequency IS NOT NULL THEN 0.0 END ELSE (frequency - m2) / s2 END AS z_frequency,
       CASE WHEN s3 = 0 THEN CASE WHEN monetary IS NOT NULL THEN 0.0 END ELSE (monetary - m3) / s3 END AS z_monetary,
       CASE WHEN s4 = 0 THEN CASE WHEN avg_order_value IS NOT NULL THEN 0.0 END ELSE (avg_order_value - m4) / s4 END AS z_avg_order_value,
       label, split
FROM t, s"""

FEATURE_DRIFT_SQL = (
    "WITH"
    + SILVER_SQL
    + _buyers_sql("2024-01-01 00:00:00", "base")
    + _buyers_sql("2024-05-01 00:00:00", "cur")
    + """,
cuts AS (
  SELECT quantile_cont(recency_days, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS r,
         quantile_cont(orders, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS f,
         quantile_cont(monetary, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS m
  FROM base
),
long AS (
  SELECT 'b' AS side, 'recency_days' AS feature, CAST(recency_days AS DOUBLE) AS v, r AS c FROM base, cuts
  UNION ALL SELECT 'b', 'frequency', orders, f FROM base, cuts
  UNION ALL SELECT 'b', 'monetary', monetary, m FROM base, cuts
  UNION ALL SELECT 'c', 'recency_days', recency_days, r FROM cur, cuts
  UNION ALL SELECT 'c', 'frequency', orders, f FROM cur, cuts
  UNION ALL SELECT 'c', 'monetary', monetary, m FROM cur, cuts
),
binned AS (
  SELECT side, feature,
         CASE WHEN v IS NULL THEN -1 ELSE len(list_filter(c, lambda x: v > x)) END AS bin
  FROM long
),
sizes AS (SELECT (SELECT COUNT(*) FROM base) AS nb, (SELECT COUNT(*) FROM cur) AS nc),
shares AS (
  SELECT feature, bin,
         COUNT(*) FILTER (WHERE side = 'b') / ANY_VALUE(nb) AS b,
         COUNT(*) FILTER (WHERE side = 'c') / ANY_VALUE(nc) AS c
  FROM binned, sizes GROUP BY feature, bin
)
SELECT feature,
       SUM((greatest(c, 0.0001) - greatest(b, 0.0001)) * ln(greatest(c, 0.0001) / greatest(b, 0.0001))) AS psi,
       CAST(ANY_VALUE(nb) AS BIGINT) AS baseline_rows, CAST(ANY_VALUE(nc) AS BIGINT) AS current_rows
FROM shares, sizes GROUP BY feature"""
)
