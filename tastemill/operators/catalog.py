"""Catalog transformations: listing summaries, the category hierarchy, attributes and many-to-many labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.functions.features import get_last_value_for_key
from tastemill.functions.scalars import exact_mean
from tastemill.operators.ordering import add_row_numbers
from tastemill.operators.relational import (
    join_aggregates,
    get_latest_per_key,
    top_n_per_group,
)
from tastemill.sources.storage import materialize_with_metrics

# Prices above PREMIUM_ABOVE are 'Premium'; prices between the two thresholds, inclusive, are 'Mid-range'.
PREMIUM_ABOVE, MID_RANGE_FROM = 1000, 500
LISTING_DEFAULTS = {"category": "unknown", "price": 0, "stock_quantity": 0}


def summarize_categories(listings: DataFrame) -> DataFrame:
    """Compute the count and mean price of active listings per category."""
    by_category = listings.where("is_active").groupBy(
        F.col("category").alias("item_category")
    )
    return by_category.agg(
        F.count("item_id").alias("item_count"),
        exact_mean("price").alias("average_price"),
    )


def price_band(price: Column) -> Column:
    """Classify a price as 'Premium', 'Mid-range' or 'Economy'. Null prices are 'Economy'."""
    return (
        F.when(price > PREMIUM_ABOVE, "Premium")
        .when(price >= MID_RANGE_FROM, "Mid-range")
        .otherwise("Economy")
    )


def summarize_price_bands(listings: DataFrame, per_category: int = 10) -> DataFrame:
    """Compute statistics per price band over the most expensive active listings in each category."""
    active_listings = listings.where("is_active").select("category", "price", "item_id")
    most_expensive = top_n_per_group(
        active_listings,
        ["category"],
        [F.desc_nulls_last("price"), F.asc_nulls_last("item_id")],
        per_category,
    )
    return most_expensive.groupBy(
        price_band(F.col("price")).alias("price_category")
    ).agg(
        F.count("item_id").alias("total_items"),
        exact_mean("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each item, with nulls filled from ``LISTING_DEFAULTS``."""
    latest = get_latest_per_key(
        listings, ["item_id"], ["updated_at", "price", "category", "is_active"]
    )
    return latest.fillna(LISTING_DEFAULTS)


def build_category_lineage(categories: DataFrame) -> DataFrame:
    """Return each ``category_id`` with its ``lineage``: the ``id, name`` of every category from the root down to it.

    A category whose parent is missing is a root. Categories in or below a cycle never reach a root and are dropped.
    Each iteration doubles the path length (pointer jumping); once no new path reaches a root, only cycles remain.
    """
    node = F.struct(
        F.col("category_id").alias("id"), F.col("category_name").alias("name")
    )
    paths = categories.select(
        "category_id",
        F.col("parent_category_id").alias("next"),
        F.array(node).alias("lineage"),
    )
    resolved_count = None
    while True:
        ancestor_paths = paths.toDF("next", "after_next", "above")
        lineage = F.concat(F.coalesce("above", F.array()), "lineage").alias("lineage")
        extended = paths.join(ancestor_paths, "next", "left").select(
            "category_id", F.col("after_next").alias("next"), lineage
        )
        paths, metrics = materialize_with_metrics(
            extended, arrived=F.count_if(F.col("next").isNull())
        )
        if metrics["arrived"] in (resolved_count, metrics["rows"]):
            return paths.where(F.col("next").isNull()).drop("next")
        resolved_count = metrics["arrived"]


def roll_up_categories(categories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each category's root, depth and path, with its direct and subtree item counts."""
    lineages = build_category_lineage(categories)
    item_counts = catalog.groupBy("category_id").agg(F.count("*").alias("own_items"))
    nodes = (
        categories.join(lineages, "category_id", "left")
        .join(item_counts, "category_id", "left")
        .fillna({"own_items": 0})
    )
    exploded = nodes.select(F.explode("lineage.id").alias("category_id"), "own_items")
    subtree_counts = exploded.groupBy("category_id").agg(
        F.sum("own_items").alias("subtree_items")
    )
    return nodes.join(subtree_counts, "category_id", "left").select(
        "category_id",
        F.col("lineage")[0]["id"].alias("root_id"),
        (F.array_size("lineage") - 1).alias("depth"),
        F.array_join("lineage.name", " > ").alias("category_path"),
        "own_items",
        "subtree_items",
    )


def pivot_attributes(catalog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot attribute ``keys`` into columns, keeping each key's last value, and count the rest in ``other_keys``."""
    attributes = F.coalesce("attributes", F.array())
    pivot_columns = {
        key: get_last_value_for_key(attributes, "attribute_key", key, "attribute_value")
        for key in keys
    }
    other_keys = F.array_except(
        F.array_compact(attributes["attribute_key"]), F.lit(list(keys))
    )
    return catalog.withColumns({**pivot_columns, "other_keys": F.size(other_keys)})


def build_label_table(links: DataFrame) -> DataFrame:
    """Build one row per label, with a ``label_id`` and ``owner_count``, from distinct ``owner_id, label`` links."""
    return add_row_numbers(
        links.groupBy("label").agg(F.count("*").alias("owner_count")),
        ["label"],
        "label_id",
    )


def build_mapping_table(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the ``owner_id, label_id`` bridge table."""
    return join_aggregates(links, labels, "label").select("owner_id", "label_id")
