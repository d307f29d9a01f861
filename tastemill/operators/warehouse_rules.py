"""Validation rules for warehouse tables: allowed values, constraints, foreign keys and defaults."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.scalars import first_true_name, moment
from tastemill.operators.integrity import (
    Between,
    ForeignKey,
    MaxLength,
    NotNull,
    OneOf,
    Unique,
)
from tastemill.operators.ratings import HIGHEST_RATING, LOWEST_RATING

# Allowed status values for each table.
USER_STATUSES = ("active", "inactive", "banned")
ITEM_STATUSES = ("available", "unavailable", "discontinued")
PURCHASE_STATUSES = ("pending", "completed", "failed")

# Item constraints, keyed by the quarantine reason recorded when a row violates them.
ITEM_CONSTRAINTS = {
    "no_name": NotNull("item_name"),
    "long_name": MaxLength("item_name", 255),
    "no_category": NotNull("category_id"),
    "no_price": NotNull("price"),
    "no_status": NotNull("status"),
    "bad_status": OneOf("status", ITEM_STATUSES),
}

CONSTRAINTS = {
    "user_accounts": (
        NotNull("username"),
        NotNull("email"),
        NotNull("status"),
        Unique("username"),
        Unique("email"),
        OneOf("status", USER_STATUSES),
    ),
    "item_catalog": tuple(ITEM_CONSTRAINTS.values()),
    "purchases": (
        NotNull("quantity"),
        NotNull("total_amount"),
        NotNull("status"),
        OneOf("status", PURCHASE_STATUSES),
    ),
    "ratings": (
        NotNull("rating"),
        Unique("rating_id"),
        Between("rating", LOWEST_RATING, HIGHEST_RATING),
    ),
}

# Tables related by foreign keys, in dependency order (parents first).
LINKED_TABLES = (
    "user_accounts",
    "item_categories",
    "item_catalog",
    "ratings",
    "purchases",
    "served_lists",
)

FOREIGN_KEYS = (
    ForeignKey("item_categories", "parent_category_id", "item_categories", "set_null"),
    ForeignKey("item_catalog", "category_id", "item_categories"),
    ForeignKey("ratings", "user_id", "user_accounts", "cascade"),
    ForeignKey("ratings", "item_id", "item_catalog", "cascade"),
    ForeignKey("purchases", "user_id", "user_accounts", "cascade"),
    ForeignKey("purchases", "item_id", "item_catalog", "cascade"),
    ForeignKey("served_lists", "user_id", "user_accounts", "cascade"),
)


def validate_items(staged: DataFrame, load_time: datetime) -> DataFrame:
    """Apply the item table's defaults, then add a ``reason`` column naming each row's first violated constraint."""
    defaults = {
        "status": F.lit("available"),
        "stock_quantity": F.lit(0),
        "created_at": moment(load_time),
    }
    with_defaults = staged.withColumns(
        {column: F.coalesce(column, value) for column, value in defaults.items()}
    )
    violations = {
        reason: constraint.is_broken()
        for reason, constraint in ITEM_CONSTRAINTS.items()
    }
    return with_defaults.withColumn("reason", first_true_name(violations))
