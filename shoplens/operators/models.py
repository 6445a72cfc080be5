"""Repeat-purchase model: training, holdout quality and batch scoring with Spark ML.

The model is a ``pyspark.ml`` pipeline -- mean imputation, standard scaling
fitted on the training rows, then logistic regression -- so scaling
statistics learned from the training split travel with the model and every
step runs distributed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.monitoring import auc_by_group

MODEL_FEATURES = ("recency_days", "frequency", "monetary", "avg_order_value", "avg_days_between")
MODEL_PARAMS = {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.0}


def _feature_frame(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({f"_x_{f}": F.col(f).cast("double") for f in features}).withColumn(
        "_x_is_repeat", (F.col("frequency") > 1).cast("double")
    )


def repurchase_pipeline(features: Sequence[str] = MODEL_FEATURES, params: dict | None = None) -> Pipeline:
    inputs = [f"_x_{f}" for f in features]
    imputed = [f"_i_{f}" for f in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=inputs, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=[*imputed, "_x_is_repeat"], outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_probability", **(params or MODEL_PARAMS)),
        ]
    )


def fit_repurchase_model(training: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Fits the pipeline on the train split of a training set."""
    train = _feature_frame(training.filter(F.col("split") == "train"), features)
    return repurchase_pipeline(features).fit(train)


def predict(model: PipelineModel, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Adds ``probability``: the model's probability of a purchase within the horizon."""
    scored = model.transform(_feature_frame(rows, features))
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("_probability")[1].alias("probability"))


def holdout_quality(model: PipelineModel, training: DataFrame) -> DataFrame:
    """Rows, positives and AUC of the model's probabilities per split."""
    scored = predict(model, training)
    counts = scored.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
    return counts.join(auc_by_group(scored, ["split"], "probability", "label"), "split").select("split", "rows", "positives", "auc")


def save_model(model: PipelineModel, location: str, quality: DataFrame, params: dict | None = None) -> None:
    """Persists the fitted model with its parameters and holdout metrics beside it."""
    model.write().overwrite().save(f"{location}/model")
    spark = quality.sparkSession
    record = json.dumps({"params": params or MODEL_PARAMS, "features": list(MODEL_FEATURES)})
    quality.withColumn("params", F.lit(record)).write.mode("overwrite").parquet(f"{location}/metrics")
    spark.createDataFrame([(record,)], "params string").write.mode("overwrite").json(f"{location}/params")


def load_model(location: str) -> PipelineModel:
    return PipelineModel.load(f"{location}/model")


def score_batch(model: PipelineModel, features: DataFrame, model_version: str) -> DataFrame:
    """Predictions for a whole feature table, stamped with the model version and scoring time."""
    return predict(model, features).select(
        "user_id", "probability", F.lit(model_version).alias("model_version"), F.current_timestamp().alias("scored_at")
    )
