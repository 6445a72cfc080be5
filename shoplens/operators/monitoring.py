"""Model monitoring: holdout quality, score drift, feature drift and threshold checks.

Prediction logs can hold the same prediction twice under a new id; those
copies count once. A scoring run happens once a week, so the UTC day of
``scored_at`` names the week.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import exact_quantiles, running_totals
from shoplens.session import checkpoint_root

SHARE_FLOOR = 0.0001
SCORE_BINS = 10
DECILES = tuple(i / 10 for i in range(1, 10))


def dedupe_predictions(log: DataFrame, id_column: str = "prediction_id") -> DataFrame:
    """Rows identical except for the prediction id count once."""
    return log.dropDuplicates([c for c in log.columns if c != id_column])


def _with_week(log: DataFrame) -> DataFrame:
    return log.withColumn("week", F.to_date("scored_at"))


def auc_by_group(df: DataFrame, group_cols: Sequence[str], score: str, label: str) -> DataFrame:
    """Area under the ROC curve per group, ties counting half (Mann-Whitney).

    Rows are first counted per (group, score); the running count of
    negatives below each score comes from a skew-safe running total, so a
    group holding most rows is still spread over many tasks. NULL when a
    group lacks positives or negatives.
    """
    group_cols = list(group_cols)
    by_score = df.groupBy(*group_cols, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    cum = running_totals(by_score, group_cols, ["_score"], {"_neg_upto": F.col("_neg")}, _score_slice(F.col("_score")))
    wins = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + 0.5 * F.col("_neg"))
    sums = cum.groupBy(*group_cols).agg(
        F.sum(wins).alias("_wins"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")
    )
    return sums.select(
        *group_cols,
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("auc"),
    )


def _score_slice(score: Column) -> Column:
    """Thousandths of a probability; NaN sorts last."""
    return F.when(F.isnan(score), float("inf")).otherwise(F.floor(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), score)) * 1000).cast("double"))


def evaluate_model(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per model version and week: rows, positives, AUC, and precision, recall and
    positive rate at ``score >= threshold``, over rows with both score and label."""
    return _evaluate(_with_week(dedupe_predictions(log)), threshold)


def _evaluate(weekly: DataFrame, threshold: float = 0.5) -> DataFrame:
    rows = weekly.filter(F.col("score").isNotNull() & F.col("label").isNotNull())
    predicted = F.col("score") >= threshold
    counts = rows.groupBy("model_version", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(predicted & (F.col("label") == 1)).alias("true_positives"),
        F.count_if(predicted).alias("predicted_positives"),
    )
    auc = auc_by_group(rows, ["model_version", "week"], "score", "label")
    return counts.join(auc, ["model_version", "week"]).select(
        "model_version",
        "week",
        "rows",
        "positives",
        "auc",
        F.try_divide("true_positives", "predicted_positives").alias("precision"),
        F.try_divide("true_positives", "positives").alias("recall"),
        F.try_divide("predicted_positives", "rows").alias("positive_rate"),
    )


def psi(current: Column, baseline: Column) -> Column:
    """One bin's term of the population stability index, shares floored."""
    c = F.greatest(current, F.lit(SHARE_FLOOR))
    b = F.greatest(baseline, F.lit(SHARE_FLOOR))
    return (c - b) * F.log(c / b)


def score_bin(score: Column, bins: int = SCORE_BINS) -> Column:
    """Equal-width bin of a score in [0, 1]; 1.0 falls in the last bin."""
    return F.least(F.greatest(F.floor(score * bins), F.lit(0)), F.lit(bins - 1)).cast("int")


def score_drift(log: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Per model version and week: rows, mean score, and the PSI of the week's
    score distribution against the version's first scored week."""
    return _drift(_with_week(dedupe_predictions(log)), bins)


def _drift(weekly: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    scored = weekly.filter(F.col("score").isNotNull()).withColumn("bin", score_bin(F.col("score"), bins))
    weeks = scored.groupBy("model_version", "week").agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"))
    counts = scored.groupBy("model_version", "week", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = weeks.select("model_version", "week", "rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    shares = grid.join(counts, ["model_version", "week", "bin"], "left").select(
        "model_version", "week", "bin", (F.coalesce("n", F.lit(0)) / F.col("rows")).alias("share")
    )
    first_week = weeks.groupBy("model_version").agg(F.min("week").alias("week"))
    baseline = shares.join(first_week, ["model_version", "week"]).select("model_version", "bin", F.col("share").alias("base"))
    index = shares.join(baseline, ["model_version", "bin"]).groupBy("model_version", "week").agg(
        F.sum(psi(F.col("share"), F.col("base"))).alias("psi")
    )
    return weeks.join(index, ["model_version", "week"]).select("model_version", "week", "rows", "mean_score", "psi")


METRICS = ("auc", "precision", "recall", "positive_rate", "null_score_rate", "score_psi", "label_rate")


def weekly_metrics(log: DataFrame) -> DataFrame:
    """Every monitored metric per model version and week, one row per metric.

    The de-duplicated log feeds three aggregations; it is materialised once
    in the shared checkpoint folder instead of being de-duplicated three times.
    """
    checkpoint_root(log.sparkSession)
    base = _with_week(dedupe_predictions(log)).checkpoint()
    rates = base.groupBy("model_version", "week").agg(
        F.try_divide(F.count_if(F.col("score").isNull()), F.count(F.lit(1))).alias("null_score_rate"),
        F.try_divide(F.count_if(F.col("label") == 1), F.count_if(F.col("label").isNotNull())).alias("label_rate"),
    )
    quality = _evaluate(base).select("model_version", "week", "auc", "precision", "recall", "positive_rate")
    drift = _drift(base).select("model_version", "week", F.col("psi").alias("score_psi"))
    wide = rates.join(quality, ["model_version", "week"], "left").join(drift, ["model_version", "week"], "left")
    long = wide.select("model_version", "week", *[F.col(m).cast("double").alias(m) for m in METRICS]).unpivot(
        ["model_version", "week"], list(METRICS), "metric", "value"
    )
    return long.filter(F.col("value").isNotNull())


def metric_violations(log: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Weeks in which a metric breaks its limit.

    A limit written for the model version overrides the one written for every
    version (NULL model_version). 'min' limits are broken below, 'max' above.
    """
    limits = thresholds.dropDuplicates(["metric", "model_version"])
    specific = limits.filter(F.col("model_version").isNotNull()).select(
        "metric", "model_version", F.col("threshold").alias("t_version"), F.col("direction").alias("d_version")
    )
    general = limits.filter(F.col("model_version").isNull()).select(
        "metric", F.col("threshold").alias("t_all"), F.col("direction").alias("d_all")
    )
    metrics = weekly_metrics(log)
    joined = metrics.join(specific, ["metric", "model_version"], "left").join(general, ["metric"], "left")
    threshold = F.coalesce("t_version", "t_all")
    direction = F.when(F.col("t_version").isNotNull(), F.col("d_version")).otherwise(F.col("d_all"))
    checked = joined.select("model_version", "week", "metric", "value", threshold.alias("threshold"), direction.alias("direction"))
    broken = ((F.col("direction") == "min") & (F.col("value") < F.col("threshold"))) | (
        (F.col("direction") == "max") & (F.col("value") > F.col("threshold"))
    )
    return checked.filter(F.col("threshold").isNotNull() & broken)


def retraining_needed(violations: DataFrame) -> bool:
    """True when any metric broke its limit; the signal that triggers retraining."""
    return not violations.isEmpty()


def decile_bin(value: Column, cut_points: Sequence[float]) -> Column:
    """Bin 0-9 by the number of cut points below the value; NULL values get bin -1."""
    above = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cut_points), F.lit(0))
    return F.when(value.isNull(), F.lit(-1)).otherwise(above)


def feature_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str]) -> DataFrame:
    """PSI of each feature between two populations, binned by the baseline's deciles.

    Cut points are the baseline's exact deciles (a value equal to a cut point
    falls in the lower bin); NULLs form a bin of their own.
    """
    deciles = exact_quantiles(baseline, list(features), DECILES)
    cuts = {f: [c for c in deciles[f] if c is not None] for f in features}
    base_rows, cur_rows = baseline.count(), current.count()

    def binned(df: DataFrame, rows: int, name: str) -> DataFrame:
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("feature"), decile_bin(F.col(f), cuts[f]).alias("bin")) for f in features])
            ).alias("x")
        ).select("x.*")
        return long.groupBy("feature", "bin").agg((F.count(F.lit(1)) / F.lit(max(rows, 1))).alias(name))

    spark = baseline.sparkSession
    grid = spark.createDataFrame([(f, b) for f in features for b in range(-1, 10)], "feature string, bin int")
    shares = (
        grid.join(binned(baseline, base_rows, "b"), ["feature", "bin"], "left")
        .join(binned(current, cur_rows, "c"), ["feature", "bin"], "left")
        .fillna(0.0, ["b", "c"])
    )
    return shares.groupBy("feature").agg(F.sum(psi(F.col("c"), F.col("b"))).alias("psi")).select(
        "feature", "psi", F.lit(base_rows).cast("long").alias("baseline_rows"), F.lit(cur_rows).cast("long").alias("current_rows")
    )
