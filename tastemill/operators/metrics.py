"""Regression, classification and ranking metrics.

Unless documented otherwise, functions expect numeric ``label`` and ``prediction`` columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import clip, safe_divide, divide_or_zero, tie_key
from tastemill.operators.ordering import add_running_totals
from tastemill.operators.ratings import LIKED_FROM, USER_ITEM_KEYS
from tastemill.operators.relational import join_aggregates
from tastemill.sources.storage import (
    materialize,
    materialize_with_metrics,
    create_local_df,
)

DECISION_THRESHOLD = 0.5
PROBABILITY_EPSILON = 1e-7


def regression_metrics(
    label: str = "label", prediction: str = "prediction"
) -> dict[str, Column]:
    """Return aggregate expressions for regression metrics, ignoring null predictions.

    ``r2`` and ``explained_variance`` are null if the label is constant.
    """
    error = F.col(label) - F.col(prediction)
    scored_label = F.when(error.isNotNull(), F.col(label))
    variance = F.when(
        F.min(scored_label) < F.max(scored_label), F.var_pop(scored_label)
    )
    mse = F.avg(error * error)
    return {
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": 1 - mse / variance,
        "explained_variance": 1 - F.var_pop(error) / variance,
    }


def rmse(label: str = "rating", prediction: str = "prediction") -> Column:
    """Return an aggregate expression for root mean squared error, ignoring null predictions."""
    error = F.col(label) - F.col(prediction)
    return F.sqrt(F.avg(error * error))


class HoldoutMetrics(NamedTuple):
    """RMSE of a model and of a training-mean baseline on the holdout rows that have a prediction."""

    rows: int
    rmse: float | None
    baseline_rmse: float | None


def compute_holdout_metrics(train: DataFrame, predictions: DataFrame) -> HoldoutMetrics:
    """Evaluate ``prediction`` against ``rating``, using the mean rating in ``train`` as the baseline."""
    with_baseline = predictions.dropna(subset=["prediction"]).withColumn(
        "_mean", train.agg(F.avg("rating")).scalar()
    )
    return HoldoutMetrics(
        *with_baseline.agg(F.count("*"), rmse(), rmse(prediction="_mean")).first()
    )


def _precision_recall(
    true_positives: Column, predicted_positives: Column, actual_positives: Column
) -> dict[str, Column]:
    return {
        "precision": divide_or_zero(true_positives, predicted_positives),
        "recall": divide_or_zero(true_positives, actual_positives),
        "f1": divide_or_zero(
            2 * true_positives, predicted_positives + actual_positives
        ),
    }


def binary_metrics(
    prediction: str = "prediction", threshold: float = DECISION_THRESHOLD
) -> dict[str, Column]:
    """Return aggregate expressions for 0/1 labels: confusion matrix, derived ratios (0 if undefined) and log loss."""
    is_positive = F.col("label") == 1
    predicted_positive = F.col(prediction) >= threshold
    tn = F.count_if(~is_positive & ~predicted_positive)
    fp = F.count_if(~is_positive & predicted_positive)
    fn = F.count_if(is_positive & ~predicted_positive)
    tp = F.count_if(is_positive & predicted_positive)
    probability = clip(F.col(prediction), PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    return {
        "accuracy": divide_or_zero(tp + tn, tn + fp + fn + tp),
        **_precision_recall(tp, tp + fp, tp + fn),
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "log_loss": F.avg(
            -F.log(F.when(is_positive, probability).otherwise(1 - probability))
        ),
    }


def named(metrics: dict[str, Column], *names: str) -> list[Column]:
    """Return the selected metrics (all by default) as columns aliased to their names."""
    return [metrics[name].alias(name) for name in names or metrics]


def _count_labels_by_threshold(
    predictions: DataFrame,
) -> tuple[DataFrame, int | None, int | None]:
    """Return label counts per threshold, along with the total numbers of positives and negatives.

    Each distinct prediction is a threshold, with counts at that value and cumulative counts at or above it.
    """
    counts = predictions.groupBy(F.col("prediction").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    counts, totals = materialize_with_metrics(
        counts, positives=F.sum("positives"), negatives=F.sum("negatives")
    )
    sum_exprs = {
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return (
        add_running_totals(counts, [F.desc("threshold")], sum_exprs),
        totals["positives"],
        totals["negatives"],
    )


def compute_roc_curve(predictions: DataFrame) -> DataFrame:
    """Return one ROC point per distinct prediction. TPR is null with no positives, and FPR with no negatives."""
    counts, positives, negatives = _count_labels_by_threshold(predictions)
    return counts.select(
        "threshold",
        "true_positives",
        "false_positives",
        safe_divide(F.col("true_positives"), F.lit(positives)).alias("tpr"),
        safe_divide(F.col("false_positives"), F.lit(negatives)).alias("fpr"),
    )


def roc_auc(predictions: DataFrame) -> float | None:
    """Compute exact ROC AUC as the fraction of correctly ordered positive-negative pairs.

    Ties count as half. Returns None unless both classes are present.
    """
    counts, positives, negatives = _count_labels_by_threshold(predictions)
    if not (positives and negatives):
        return None
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("true_positives") - F.col("positives") / 2)
    )
    return counts.agg(concordant_pairs).first()[0] / (positives * negatives)


def build_evaluation_report(predictions: DataFrame) -> DataFrame:
    """Return a single row of regression and classification metrics.

    All columns except ``n`` and ``rmse`` are null unless both classes are present.
    """
    metrics = {
        **regression_metrics(),
        **binary_metrics(),
        "roc_auc": F.lit(roc_auc(predictions)).cast("double"),
    }
    has_both_labels = F.min("label") < F.max("label")
    conditional_metrics = (
        "r2 explained_variance accuracy precision recall f1 roc_auc tn fp fn tp".split()
    )
    return predictions.agg(
        F.count("*").alias("n"),
        *named(metrics, "rmse"),
        *(
            F.when(has_both_labels, metrics[name]).alias(name)
            for name in conditional_metrics
        ),
    )


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute support, precision, recall and F1 per class, plus a 'weighted' row of support-weighted means."""
    is_correct = (F.col("label") == F.col("prediction")).cast("int")
    indicators = predictions.select(
        F.stack(
            F.lit(2),
            "label",
            F.lit(1),
            F.lit(0),
            is_correct,
            "prediction",
            F.lit(0),
            F.lit(1),
            F.lit(0),
        )
    ).toDF("class_label", "actual", "predicted", "correct")
    metrics = _precision_recall(F.sum("correct"), F.sum("predicted"), F.sum("actual"))
    per_class = materialize(
        indicators.groupBy(F.col("class_label").cast("string")).agg(
            F.sum("actual").alias("support"), *named(metrics)
        )
    )
    means = (
        safe_divide(F.sum(F.col(name) * F.col("support")), F.sum("support")).alias(name)
        for name in metrics
    )
    weighted = per_class.groupBy(F.lit("weighted").alias("class_label")).agg(
        F.sum("support").alias("support"), *means
    )
    return per_class.unionByName(weighted)


def compute_residual_histogram(predictions: DataFrame, num_bins: int = 50) -> DataFrame:
    """Compute ``row_count`` and mean residual for equal-width prediction bins, including empty bins."""
    low, high = predictions.agg(F.min("prediction"), F.max("prediction")).first()
    value_range = F.lit(high).cast("double") - F.lit(low).cast("double")
    # The epsilon ensures a prediction on a bin edge is assigned to the bin starting at that edge.
    bin_index = F.floor(
        divide_or_zero(num_bins * (F.col("prediction") - F.lit(low)), value_range)
        + 1e-9
    )
    bin_stats = predictions.groupBy(
        F.least(bin_index, F.lit(num_bins - 1)).alias("bin_no")
    ).agg(
        F.count("*").alias("row_count"),
        F.avg(F.col("label") - F.col("prediction")).alias("mean_residual"),
    )
    all_bins = predictions.sparkSession.range(
        0, 0 if low is None else num_bins, numPartitions=1
    ).toDF("bin_no")
    return all_bins.join(bin_stats, "bin_no", "left").select(
        F.col("bin_no").cast("int"),
        (F.lit(low) + F.col("bin_no") * value_range / num_bins).alias("lower_edge"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "mean_residual",
    )


def compare_variants(
    predictions: DataFrame, variant_col: str, control: str, challenger: str
) -> DataFrame:
    """Return one row of metrics for each of two variants. The challenger wins only with a strictly lower RMSE."""
    aggregated = (
        predictions.where(F.col(variant_col).isin(control, challenger))
        .groupBy(variant_col)
        .agg(F.count("*"), F.avg("label"), F.avg("prediction"), rmse("label"))
    )
    variant_metrics = {
        control: (0, None, None, None),
        challenger: (0, None, None, None),
    }
    variant_metrics.update({name: values for name, *values in aggregated.collect()})
    rmse_values = variant_metrics[challenger][-1], variant_metrics[control][-1]
    winner = (
        challenger
        if None not in rmse_values and rmse_values[0] < rmse_values[1]
        else control
    )
    report = [
        (name, *values, name == winner) for name, values in variant_metrics.items()
    ]
    schema = "requests bigint, click_rate double, mean_prediction double, rmse double, is_winner boolean"
    return create_local_df(
        predictions.sparkSession, report, f"{variant_col} string, {schema}"
    )


def compute_ranking_metrics(
    rec_lists: DataFrame, relevant: DataFrame, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Compute mean precision@k, recall@k, MAP@k and mean reciprocal rank, grouped by ``group_cols``.

    ``rec_lists`` has one ``item_ids`` array per user and group; ``relevant`` has distinct user-item pairs. MAP is
    defined here as the mean of precision@1 through precision@k, so a hit at position p adds (1/p + ... + 1/k) / k.
    """
    entries = rec_lists.select(
        "user_id", *group_cols, F.posexplode_outer("item_ids").alias("at", "item_id")
    )
    hit_index = F.when(F.col("is_hit"), F.col("at"))
    gains = [
        sum(1 / i for i in range(position, k + 1)) / k for position in range(1, k + 1)
    ]
    per_list = (
        entries.join(
            relevant.select(*USER_ITEM_KEYS, F.lit(True).alias("is_hit")),
            USER_ITEM_KEYS,
            "left",
        )
        .groupBy("user_id", *group_cols)
        .agg(
            F.count_if(hit_index < k).alias("hits"),
            F.coalesce(F.sum(F.get(F.lit(gains), hit_index)), F.lit(0.0)).alias(
                "mean_precision"
            ),
            divide_or_zero(F.lit(1), F.min(hit_index) + 1).alias("reciprocal_rank"),
        )
    )
    return (
        join_aggregates(
            per_list,
            relevant.groupBy("user_id").agg(F.count("*").alias("relevant")),
            "user_id",
            "left",
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("user_count"),
            F.avg(F.col("hits") / k).alias(f"precision_at_{k}"),
            F.avg(divide_or_zero(F.col("hits"), F.col("relevant"))).alias(
                f"recall_at_{k}"
            ),
            F.avg("mean_precision").alias(f"map_at_{k}"),
            F.avg("reciprocal_rank").alias("mrr"),
        )
    )


def compute_global_top_k_metrics(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Return a single row with precision and recall for the top ``k`` predictions across all users.

    Each recommended row matches every liked rating of its item, regardless of user, so both metrics can exceed 1.
    """
    scored = predictions.dropna(subset=["prediction"])
    top_k = (
        scored.orderBy(tie_key(F.col("prediction")).desc(), "rating_id")
        .limit(k)
        .select("item_id")
        .collect()
    )
    matches = sum(
        ((F.col("item_id") == row.item_id).cast("int") for row in top_k), F.lit(0)
    )
    relevant_count = F.count("*")
    recommended_count = F.lit(len(top_k)).cast("bigint")
    hit_count = F.coalesce(F.sum(matches), F.lit(0))
    return scored.where(F.col("rating") >= LIKED_FROM).agg(
        relevant_count.alias("relevant_count"),
        recommended_count.alias("recommended_count"),
        hit_count.alias("hit_count"),
        safe_divide(hit_count, recommended_count).alias("precision"),
        safe_divide(hit_count, relevant_count).alias("recall"),
    )


def compute_triplet_losses(distances: DataFrame, margin: float = 1.0) -> DataFrame:
    """Compute each user's triplet loss over all positive-negative item pairs without materialising the pairs.

    ``distances`` has ``user_id, is_positive, distance``. A positive at distance p incurs a loss of ``p + margin - n``
    for each negative at distance ``n < p + margin``, so running counts and sums over the sorted negatives suffice.
    """
    distance = F.col("distance")

    def make_event(position: Column, role: int) -> Column:
        return F.struct(position.alias("at"), F.lit(role).alias("role"))

    negative, positive, margin_bound = range(3)
    positive_events = F.when(
        F.col("is_positive"),
        F.array(
            make_event(distance, positive), make_event(distance + margin, margin_bound)
        ),
    )
    events = distances.select(
        "user_id",
        F.inline(positive_events.otherwise(F.array(make_event(distance, negative)))),
    )

    def mask_by_role(role: int, value: Column) -> Column:
        return F.when(F.col("role") == role, value).otherwise(0)

    sum_exprs = {
        "nearer": mask_by_role(negative, F.lit(1)),
        "nearer_sum": mask_by_role(negative, F.col("at")),
    }
    triplet_count = F.sum(mask_by_role(positive, F.lit(1))) * F.sum(
        mask_by_role(negative, F.lit(1))
    )
    return (
        add_running_totals(events, ["at", "role"], sum_exprs, within="user_id")
        .groupBy("user_id")
        .agg(
            triplet_count.alias("triplet_count"),
            safe_divide(
                F.sum(
                    mask_by_role(
                        margin_bound,
                        F.col("nearer") * F.col("at") - F.col("nearer_sum"),
                    )
                ),
                triplet_count,
            ).alias("mean_loss"),
            (triplet_count - F.sum(mask_by_role(positive, F.col("nearer")))).alias(
                "ordered_count"
            ),
        )
        .where(F.col("triplet_count") > 0)
    )
