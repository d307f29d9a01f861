"""Feature engineering for users, transactions, text and stored vectors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions import features, text
from tastemill.functions.json_values import as_string, parse_object, record_type
from tastemill.functions.scalars import (
    is_finite,
    safe_divide,
    divide_or_zero,
    snap_to_zero,
    tie_key,
)
from tastemill.operators.relational import (
    computed_once,
    deduplicate_array_by_field,
    require_columns,
)

GENDERS = ("male", "female", "other")
AGE_RANGE = (0, 100)
LARGE_AMOUNT_THRESHOLD = 1000


def count_interactions(messages: DataFrame) -> DataFrame:
    """Count interactions, clicks and views per ``user_key`` (the user ID as a string), deduplicating redeliveries."""
    event = parse_object(F.col("msg_value"), record_type("user_id", "interaction_type"))
    events = computed_once(
        messages.select("msg_value").distinct(), "event", event
    ).select(
        as_string(F.col("event.user_id")).alias("user_key"),
        as_string(F.col("event.interaction_type")).alias("kind"),
    )
    return events.groupBy("user_key").agg(
        F.count("*").alias("interaction_count"),
        F.count_if(F.col("kind") == "click").alias("click_count"),
        F.count_if(F.col("kind") == "view").alias("view_count"),
    )


def build_user_features(accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute scaled age, one-hot encoded gender, interaction counts and click-through rate for each account."""
    require_columns(accounts, ["user_id", "age", "gender"])
    require_columns(messages, ["msg_value"])
    counts = count_interactions(messages)
    joined = accounts.join(
        counts, F.col("user_id").cast("string") == F.col("user_key"), "left"
    )
    return joined.fillna(0, ["age", *counts.columns[1:]]).select(
        "user_id",
        features.min_max_scale(F.col("age"), *AGE_RANGE).alias("age_scaled"),
        *(
            flag.alias(name)
            for name, flag in features.one_hot("gender", GENDERS).items()
        ),
        "interaction_count",
        F.log1p("interaction_count").alias("interaction_count_log"),
        "click_count",
        "view_count",
        divide_or_zero(F.col("click_count"), F.col("view_count")).alias("ctr"),
    )


def build_transaction_features(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute basket size, discount, income ratio, a large-amount flag and time features for each purchase."""
    amount = F.col("total_amount")
    return purchases.join(
        accounts.select("user_id", "monthly_income"), "user_id", "left"
    ).select(
        "transaction_id",
        safe_divide(amount, F.col("quantity")).alias("avg_basket_size"),
        features.discount_percentage(
            F.col("list_price") * F.col("quantity"), amount
        ).alias("discount_percentage"),
        safe_divide(amount, F.col("monthly_income")).alias("income_ratio"),
        features.above(amount, LARGE_AMOUNT_THRESHOLD).alias("is_large"),
        *(
            value.alias(name)
            for name, value in features.extract_time_parts(
                F.col("transaction_date")
            ).items()
        ),
    )


def extract_text_features(df: DataFrame, column: str) -> DataFrame:
    """Replace a text column with length, character ratio and lexicon-based sentiment features."""
    content, words = F.col(column), F.col("_words")
    text_features = {
        "word_count": F.size(words),
        "text_length": F.length(content),
        "alpha_ratio": text.letter_share(content),
        "digit_ratio": text.digit_share(content),
        "sentiment": text.sentiment(words),
        "is_positive_label": text.is_positive_label(content),
    }
    return (
        computed_once(df, "_words", text.tokens(content))
        .withColumns(text_features)
        .drop(column, "_words")
    )


def scale_within_rows(
    df: DataFrame,
    column: str,
    z_threshold: float = 2.0,
    min_squared_deviation: float = 0.25,
) -> DataFrame:
    """Explode a vector column and apply imputation, scaling, outlier replacement and feature selection per vector.

    Non-finite elements are imputed with the mean of the vector's finite elements. Vectors with no finite elements
    produce no rows.
    """

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    finite_values = F.col("_known")
    mean = F.col("_mean")
    x = F.col("filled")
    low = F.array_min(finite_values)
    high = F.array_max(finite_values)
    vectors = computed_once(df, "_known", F.filter(column, is_finite)).where(
        F.size(finite_values) > 0
    )
    vectors = computed_once(
        vectors,
        "_mean",
        F.when(low < high, sum_array(finite_values) / F.size(finite_values)).otherwise(
            low
        ),
    )
    stddev = F.sqrt(
        sum_array(F.transform(finite_values, lambda value: (value - mean) ** 2))
        / F.size(column)
    )
    vectors = computed_once(
        vectors,
        "_stats",
        F.struct(low.alias("low"), high.alias("high"), stddev.alias("deviation")),
    )

    stats = F.col("_stats")
    z_score = safe_divide(x - mean, stats["deviation"])
    derived = {
        "filled": x,
        "z_score": z_score,
        "minmax": safe_divide(x - stats["low"], stats["high"] - stats["low"]),
        "despiked": F.when(tie_key(F.abs(z_score) - z_threshold) >= 0, mean).otherwise(
            x
        ),
    }
    imputed = F.transform(
        column, lambda value: F.when(is_finite(value), value).otherwise(mean)
    )
    return vectors.select(
        "*", F.posexplode(imputed).alias("feature_no", "filled")
    ).select(
        *(name for name in df.columns if name != column),
        "feature_no",
        *(snap_to_zero(value).alias(name) for name, value in derived.items()),
        ((x - mean) ** 2 >= min_squared_deviation).alias("selected"),
    )


def build_constant_features(values: Mapping[str, str]) -> Column:
    """Build a feature array of literal (name, value) structs."""
    return F.array(
        *(F.struct(F.lit(name), F.lit(value)) for name, value in values.items())
    )


def build_column_features(columns: Sequence[str]) -> Column:
    """Build a feature array of (name, value) structs from each row's non-null ``columns``."""
    pairs = F.array(
        *(
            F.struct(F.lit(name), F.col(name).cast("string").alias("value"))
            for name in columns
        )
    )
    return F.filter(pairs, lambda pair: pair["value"].isNotNull())


def merge_features(
    df: DataFrame, key: str, feature_sets: Mapping[str, Column]
) -> DataFrame:
    """Merge named arrays of (name, value) structs into one row per feature, keeping the last value for each name."""

    def tag_with_source(source: str, pairs: Column) -> Column:
        typed_pairs = F.coalesce(
            pairs.cast("array<struct<feature_name string, feature_value string>>"),
            F.array(),
        )
        return F.transform(
            typed_pairs, lambda pair: pair.withField("source", F.lit(source))
        )

    latest_first = F.reverse(
        F.concat(
            *(tag_with_source(source, pairs) for source, pairs in feature_sets.items())
        )
    )
    return deduplicate_array_by_field(
        df, "_merged", latest_first, "feature_name"
    ).select(key, F.inline("_merged"))
