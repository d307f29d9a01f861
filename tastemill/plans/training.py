"""Model training plans. Each returns predictions or a report; any saved models are written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.jobs import personalization, training
from tastemill.models.factor_lists import rerank_lists
from tastemill.models.factors import FactorModel
from tastemill.models.importance import feature_importances
from tastemill.models.neural import NeuralSettings, NeuralTrainer
from tastemill.operators.ratings import get_user_item_ratings
from tastemill.operators.relational import ensure_min_partitions
from tastemill.sources.storage import scratch_path
from tastemill.sources.tables import read_table, get_table_path

# Candidate combinations of learning rate, batch size and epochs (10, 20 and 15 in total across passes).
HYPERPARAMETER_SETS = (
    NeuralSettings(learning_rate=0.01, batch_size=32, passes=2, epochs_per_pass=5),
    NeuralSettings(learning_rate=0.001, batch_size=64, passes=4, epochs_per_pass=5),
    NeuralSettings(learning_rate=0.005, batch_size=128, passes=3, epochs_per_pass=5),
)


def factor_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explicit-feedback factor model's predictions for all training and holdout interactions."""
    ratings, catalog = (
        read_table(spark, data_dir, name) for name in ("ratings", "item_catalog")
    )
    return personalization.predict_held_out(
        ratings, catalog, scratch_path(spark, "model")
    )


def personalization_implicit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items per user from the implicit-feedback factor model."""
    ratings, catalog = (
        read_table(spark, data_dir, name) for name in ("ratings", "item_catalog")
    )
    return personalization.personalize_implicit(
        ratings, catalog, scratch_path(spark, "model"), scratch_path(spark, "lists")
    )


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train factor and neural models on standardised ratings from a single config and return their predictions."""
    config = {
        "data": get_table_path(data_dir, "ratings"),
        "model_save_path": scratch_path(spark, "models"),
        "evaluation": {"save_results": scratch_path(spark, "metrics")},
        "collaborative_filtering": {"rank": 10, "iterations": 10},
        "deep_learning": {"embedding_size": 50},
    }
    return training.train_from_config(spark, config)


def factor_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error for six combinations of rank and regularisation, flagging the best."""
    trials = training.search_factor_grid(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )
    return trials.withColumn(
        "regularization", F.col("regularization").cast("decimal(3,2)")
    )


def factor_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for each rated user-item pair, with the error for each of the five folds."""
    return training.cross_validate_factors(read_table(spark, data_dir, "ratings"))


def factor_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, MAP and reciprocal rank for explicit and implicit factor models on holdout likes."""
    return training.evaluate_factor_lists(read_table(spark, data_dir, "ratings"))


def factor_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's loss before and after each of ten full-batch gradient descent steps."""
    return training.refine_by_gradient(
        read_table(spark, data_dir, "ratings"), data_dir, scratch_path(spark, "model")
    )


def factor_scheduled_minibatch_training(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the scheduled hyperparameters and the error for each epoch of mini-batch training."""
    return training.train_on_schedule(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )


def confidence_weighted_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated user-item pair with a factor model that upweights ratings backed by purchases."""
    ratings, purchases = (
        read_table(spark, data_dir, name) for name in ("ratings", "purchases")
    )
    return training.train_with_confidence(
        ratings, purchases, scratch_path(spark, "model")
    )


def neural_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated user-item pair with the tuned neural rating model."""
    return training.train_neural_ratings(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )


def neural_hyperparameter_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neural model's validation error for three combinations of learning rate, batch size and epochs."""
    return training.compare_neural_settings(
        read_table(spark, data_dir, "ratings"), HYPERPARAMETER_SETS
    )


def neural_rerank_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each served list with a neural model trained on all ratings and return its top 5 with explanations."""
    model = NeuralTrainer.prepare(
        get_user_item_ratings(read_table(spark, data_dir, "ratings"))
    ).fit(NeuralSettings())
    return rerank_lists(
        model, ensure_min_partitions(read_table(spark, data_dir, "served_lists"))
    )


def neural_interaction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that the user likes the item for each rated user-item pair."""
    return training.train_like_classifier(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )


def neural_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 of all items, using the like classifier checkpoint with the lowest validation loss."""
    ratings = read_table(spark, data_dir, "ratings")
    return training.recommend_with_network(
        ratings, scratch_path(spark, "model"), scratch_path(spark, "lists")
    )


def pairwise_ranking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned distance for each liked or disliked user-item pair."""
    return training.train_pairwise_ranking(
        read_table(spark, data_dir, "ratings"), scratch_path(spark, "model")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of the saved model's score, age, income, price and stock for predicting ratings."""
    accounts = read_table(spark, data_dir, "user_accounts").select(
        "user_id", "age", "monthly_income"
    )
    catalog = read_table(spark, data_dir, "item_catalog").select(
        "item_id", "price", "stock_quantity"
    )
    scored = FactorModel.load(spark, data_dir).predict(
        get_user_item_ratings(read_table(spark, data_dir, "ratings")), "factor_score"
    )
    features = scored.join(accounts, "user_id", "left").join(catalog, "item_id", "left")
    return feature_importances(
        features,
        ["factor_score", *accounts.columns[1:], *catalog.columns[1:]],
        "rating",
    )
