"""Retraining of the repeat-purchase model when monitoring finds a violation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.jobs.features import MODEL_VERSION, train_model
from shoplens.jobs.inputs import table
from shoplens.operators import monitoring
from shoplens.plans import registry

OUTCOME_DDL = "live_version string, violations bigint, retrained boolean, candidate_auc double, min_auc double, promoted boolean"


def retrain_on_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the metrics of the model that scored last; on a violation trains a candidate and promotes it if it is good enough.

    The candidate is kept under a version of its own with its parameters and metrics. Batch scoring uses it
    once promoted; a rejected one leaves the live model in place. Returns one row that says what happened.
    """
    log, thresholds = table(spark, data_dir, "prediction_log"), table(spark, data_dir, "metric_thresholds")
    latest = log.agg(F.max(F.struct("scored_at", "model_version"))).first()[0]
    live = latest["model_version"] if latest else None
    violations = monitoring.metric_violations(log, thresholds).filter(F.col("model_version") == live).count() if latest else 0
    limit = thresholds.filter("metric = 'auc' AND model_version IS NULL AND direction = 'min'").agg(F.max("threshold")).first()[0]
    auc, promoted = None, False
    if violations:
        version = f"{MODEL_VERSION}-{uuid.uuid4().hex[:8]}"
        location, metrics = train_model(spark, data_dir, version)
        auc = metrics.filter("split = 'test'").agg(F.max("auc")).first()[0]
        promoted = good_enough(auc, limit)
        registry.add_model(spark, data_dir, version, location, promoted)
    return spark.createDataFrame([(live, violations, violations > 0, auc, limit, promoted)], OUTCOME_DDL)


def good_enough(auc: float | None, limit: float | None) -> bool:
    """A candidate is promoted if its AUC on the test rows reaches the limit, or if there is no limit."""
    return limit is None or (auc is not None and auc >= limit)
