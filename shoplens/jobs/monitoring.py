"""Monitoring of the logged repeat-purchase model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs.inputs import SILVER_SQL, silver, table
from shoplens.jobs.stored import stored_result
from shoplens.operators import monitoring, outcomes
from shoplens.plans.tables import table_location
from shoplens.session import new_workspace


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly holdout quality of each logged model version against observed outcomes."""
    return monitoring.evaluate_model(table(spark, data_dir, "prediction_log"))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly PSI of logged scores against each version's first scored week."""
    return monitoring.score_drift(table(spark, data_dir, "prediction_log"))


def metric_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a monitored metric breaks its threshold.

    The violations are written as a table, and a one-row flag table beside it
    records whether any exists, which is what triggers retraining.
    """
    violations = monitoring.metric_violations(table(spark, data_dir, "prediction_log"), table(spark, data_dir, "metric_thresholds"))
    root = new_workspace(spark, "model-monitoring")
    location = table_location(root, "monitoring", "metric_violations")
    violations.write.mode("overwrite").parquet(location)
    stored = spark.read.parquet(location)
    flag = monitoring.retraining_needed(stored)
    spark.createDataFrame([(flag,)], "retraining_needed boolean").write.mode("overwrite").parquet(
        table_location(root, "monitoring", "retraining_trigger")
    )
    return stored


LABELLED_DDL = (
    "prediction_id bigint, model_version string, scored_at timestamp, user_id string, score double, orders bigint, spend double, "
    "last_order timestamp, outcome int"
)


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged prediction with the shopper's purchases before and within 30 days after it, written as a table."""
    found = outcomes.label_predictions(table(spark, data_dir, "prediction_log"), silver(spark, data_dir))
    return stored_result(found, "labelled_predictions", LABELLED_DDL, ("scored_at", "prediction_id"))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

_DEDUP = """
dedup AS (
  SELECT DISTINCT model_version, scored_at, user_id, score, label, CAST(scored_at AS DATE) AS week FROM prediction_log
)"""

_EVALUATE = _DEDUP + """,
rows AS (SELECT * FROM dedup WHERE score IS NOT NULL AND label IS NOT NULL),
by_score AS (
  SELECT model_version, week, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
  FROM rows GROUP BY ALL
),
cum AS (
  SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_version, week ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
),
auc AS (
  SELECT model_version, week, SUM(pos * (below + 0.5 * neg)) AS wins, SUM(pos) AS p, SUM(neg) AS n FROM cum GROUP BY ALL
),
quality AS (
  SELECT r.model_version, r.week, COUNT(*) AS rows, COUNT(*) FILTER (WHERE label = 1) AS positives,
         COUNT(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, COUNT(*) FILTER (WHERE score >= 0.5) AS pp
  FROM rows r GROUP BY ALL
),
evaluation AS (
  SELECT q.model_version, q.week, CAST(q.rows AS BIGINT) AS rows, CAST(q.positives AS BIGINT) AS positives,
         CASE WHEN a.p > 0 AND a.n > 0 THEN a.wins / (a.p * a.n) END AS auc,
         CASE WHEN q.pp > 0 THEN q.tp / q.pp END AS precision,
         CASE WHEN q.positives > 0 THEN q.tp / q.positives END AS recall,
         q.pp / q.rows AS positive_rate
  FROM quality q JOIN auc a USING (model_version, week)
)"""

EVALUATE_MODEL_SQL = "WITH" + _EVALUATE + "\nSELECT * FROM evaluation"

_DRIFT = _DEDUP + """,
scored AS (
  SELECT *, CAST(least(greatest(floor(score * 10), 0), 9) AS INTEGER) AS bin FROM dedup WHERE score IS NOT NULL
),
weeks AS (SELECT model_version, week, COUNT(*) AS rows, avg(score) AS mean_score FROM scored GROUP BY ALL),
counts AS (SELECT model_version, week, bin, COUNT(*) AS n FROM scored GROUP BY ALL),
grid AS (SELECT model_version, week, rows, unnest(range(0, 10)) AS bin FROM weeks),
shares AS (
  SELECT g.model_version, g.week, g.bin, COALESCE(c.n, 0) / g.rows AS share
  FROM grid g LEFT JOIN counts c USING (model_version, week, bin)
),
first_week AS (SELECT model_version, MIN(week) AS week FROM weeks GROUP BY 1),
baseline AS (SELECT s.model_version, s.bin, s.share AS base FROM shares s JOIN first_week USING (model_version, week)),
drift AS (
  SELECT s.model_version, s.week,
         SUM((greatest(s.share, 0.0001) - greatest(b.base, 0.0001)) * ln(greatest(s.share, 0.0001) / greatest(b.base, 0.0001))) AS psi
  FROM shares s JOIN baseline b USING (model_version, bin) GROUP BY ALL
),
score_drift AS (
  SELECT w.model_version, w.week, CAST(w.rows AS BIGINT) AS rows, w.mean_score, d.psi
  FROM weeks w JOIN drift d USING (model_version, week)
)"""

SCORE_DRIFT_SQL = "WITH" + _DRIFT + "\nSELECT * FROM score_drift"

METRIC_VIOLATIONS_SQL = "WITH" + _EVALUATE + _DRIFT.replace(_DEDUP, "", 1) + """,
rates AS (
  SELECT model_version, week,
         COUNT(*) FILTER (WHERE score IS NULL) / COUNT(*) AS null_score_rate,
         CASE WHEN COUNT(*) FILTER (WHERE label IS NOT NULL) > 0
              THEN COUNT(*) FILTER (WHERE label = 1) / COUNT(*) FILTER (WHERE label IS NOT NULL) END AS label_rate
  FROM dedup GROUP BY ALL
),
wide AS (
  SELECT r.model_version, r.week, e.auc, e.precision, e.recall, e.positive_rate, r.null_score_rate, d.psi AS score_psi, r.label_rate
  FROM rates r LEFT JOIN evaluation e USING (model_version, week) LEFT JOIN score_drift d USING (model_version, week)
),
long AS (
  UNPIVOT wide ON auc, precision, recall, positive_rate, null_score_rate, score_psi, label_rate INTO NAME metric VALUE value
),
limits AS (SELECT DISTINCT ON (metric, model_version) * FROM metric_thresholds),
checked AS (
  SELECT l.model_version, l.week, l.metric, l.value,
         COALESCE(s.threshold, g.threshold) AS threshold,
         CASE WHEN s.threshold IS NOT NULL THEN s.direction ELSE g.direction END AS direction
  FROM long l
  LEFT JOIN limits s ON s.metric = l.metric AND s.model_version = l.model_version
  LEFT JOIN limits g ON g.metric = l.metric AND g.model_version IS NULL
)
SELECT model_version, week, metric, CAST(value AS DOUBLE) AS value, threshold, direction FROM checked
WHERE value IS NOT NULL AND threshold IS NOT NULL
  AND ((direction = 'min' AND value < threshold) OR (direction = 'max' AND value > threshold))"""

LABEL_PREDICTIONS_SQL = "WITH" + SILVER_SQL + """,
bought AS (SELECT user_id, user_session, event_time, CASE WHEN isnan(price) THEN 0 ELSE price END AS price FROM silver WHERE event_type = 'purchase'),
before AS (
  SELECT prediction_id, COUNT(DISTINCT (user_session, event_time)) AS orders, ROUND(SUM(price), 2) AS spend, MAX(event_time) AS last_order
  FROM prediction_log p JOIN bought b ON b.user_id = p.user_id AND event_time < scored_at GROUP BY prediction_id
),
after AS (
  SELECT DISTINCT prediction_id FROM prediction_log p JOIN bought b ON b.user_id = p.user_id AND event_time >= scored_at AND event_time < scored_at + INTERVAL 30 DAY
)
SELECT p.prediction_id, model_version, scored_at, user_id, score, CAST(COALESCE(orders, 0) AS BIGINT) AS orders, COALESCE(spend, 0) AS spend, last_order,
       CASE WHEN scored_at + INTERVAL 30 DAY <= TIMESTAMP '2024-05-01' THEN CAST(a.prediction_id IS NOT NULL AS INTEGER) END AS outcome
FROM prediction_log p LEFT JOIN before b USING (prediction_id) LEFT JOIN after a USING (prediction_id)"""
