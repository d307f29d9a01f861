"""Plans for warehouse loads, constraint checks and relational modelling of the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.functions.scalars import moment
from tastemill.jobs import maintenance, warehouse
from tastemill.operators.catalog import pivot_attributes, roll_up_categories
from tastemill.operators.integrity import count_constraint_violations, find_orphans
from tastemill.operators.ratings import USER_ITEM_KEYS
from tastemill.operators.warehouse_rules import CONSTRAINTS, FOREIGN_KEYS, LINKED_TABLES
from tastemill.sources.storage import scratch_path
from tastemill.sources.tables import SCHEMAS, read_table, get_table_path
from tastemill.sources.versioned import VersionedTable

LOAD_TIME = datetime(2024, 4, 1)
UPDATE_BATCH_STARTS = (
    datetime(2024, 3, 1),
    datetime(2024, 3, 11),
    datetime(2024, 3, 21),
)
ITEM_ATTRIBUTES = ("color", "brand", "material", "weight_g")


def etl_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the count and average price of active listings per category into the warehouse and return the result."""
    return warehouse.load_category_summary(
        spark, get_table_path(data_dir, "item_feed"), scratch_path(spark, "categories")
    )


CATEGORY_SUMMARY_SQL = """
SELECT category AS item_category, count(item_id) AS item_count, avg(price) AS average_price
FROM item_feed WHERE is_active GROUP BY ALL"""


def etl_price_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and report price-band statistics for the 10 most expensive active listings in each category."""
    output_dir = scratch_path(spark, "price-bands")
    return warehouse.load_price_bands(
        spark,
        get_table_path(data_dir, "item_feed"),
        f"{output_dir}/table",
        f"{output_dir}/report",
    )


PRICE_BANDS_SQL = """
WITH dearest AS (
    SELECT * FROM item_feed WHERE is_active
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY price DESC NULLS LAST, item_id NULLS LAST) <= 10)
SELECT CASE WHEN price > 1000 THEN 'Premium' WHEN price >= 500 THEN 'Mid-range' ELSE 'Economy' END AS price_category,
       count(item_id) AS total_items, avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
FROM dearest GROUP BY ALL"""


def etl_evolve_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category summary from each item's latest record, evolving the schema to add a ``brand`` column."""
    expected_schema = f"{SCHEMAS['item_feed']}, brand string"
    return warehouse.load_cleaned_summary(
        spark,
        get_table_path(data_dir, "item_feed"),
        scratch_path(spark, "categories"),
        expected_schema,
    )


CLEANED_CATEGORY_SUMMARY_SQL = """
WITH latest AS (
    SELECT * FROM item_feed
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, price DESC NULLS LAST,
                               category DESC NULLS LAST, is_active DESC NULLS LAST) = 1)
SELECT coalesce(category, 'unknown') AS item_category, count(item_id) AS item_count,
       avg(coalesce(price, 0)) AS average_price
FROM latest WHERE is_active GROUP BY ALL"""


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, unique, allowed-value and length constraint in the staged tables."""
    return count_constraint_violations(
        {name: read_table(spark, data_dir, name) for name in CONSTRAINTS}, CONSTRAINTS
    )


CONSTRAINT_VIOLATIONS_SQL = """
WITH counts AS (
    SELECT 'user_accounts' AS table_name, count(*) AS checked_rows, unnest([
        ('not_null', 'username', count(*) - count(username)), ('not_null', 'email', count(*) - count(email)),
        ('not_null', 'status', count(*) - count(status)),
        ('unique', 'username', count(username) - count(DISTINCT username)),
        ('unique', 'email', count(email) - count(DISTINCT email)),
        ('allowed', 'status', count(*) FILTER (status NOT IN ('active', 'inactive', 'banned')))]) AS found
    FROM user_accounts
    UNION ALL SELECT 'item_catalog', count(*), unnest([
        ('not_null', 'item_name', count(*) - count(item_name)), ('not_null', 'price', count(*) - count(price)),
        ('not_null', 'category_id', count(*) - count(category_id)), ('not_null', 'status', count(*) - count(status)),
        ('allowed', 'status', count(*) FILTER (status NOT IN ('available', 'unavailable', 'discontinued'))),
        ('length', 'item_name', count(*) FILTER (length(item_name) > 255))])
    FROM item_catalog
    UNION ALL SELECT 'purchases', count(*), unnest([
        ('not_null', 'quantity', count(*) - count(quantity)), ('not_null', 'status', count(*) - count(status)),
        ('not_null', 'total_amount', count(*) - count(total_amount)),
        ('allowed', 'status', count(*) FILTER (status NOT IN ('pending', 'completed', 'failed')))])
    FROM purchases
    UNION ALL SELECT 'ratings', count(*), unnest([
        ('not_null', 'rating', count(*) - count(rating)), ('unique', 'rating_id', count(*) - count(DISTINCT rating_id)),
        ('allowed', 'rating', count(*) FILTER (rating NOT BETWEEN 1 AND 5))])
    FROM ratings)
SELECT found[1] AS rule, table_name, found[2] AS column_name, checked_rows, found[3] AS violations FROM counts"""


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referenced user, item and category IDs that have no parent row, with the orphan row count for each."""
    return find_orphans(
        {name: read_table(spark, data_dir, name) for name in LINKED_TABLES},
        FOREIGN_KEYS,
    )


ORPHANS_SQL = """
WITH links(child_table, child_column, missing_id) AS (
    SELECT 'ratings', 'user_id', user_id FROM ratings ANTI JOIN user_accounts USING (user_id)
    UNION ALL SELECT 'purchases', 'user_id', user_id FROM purchases ANTI JOIN user_accounts USING (user_id)
    UNION ALL SELECT 'served_lists', 'user_id', user_id FROM served_lists ANTI JOIN user_accounts USING (user_id)
    UNION ALL SELECT 'ratings', 'item_id', item_id FROM ratings ANTI JOIN item_catalog USING (item_id)
    UNION ALL SELECT 'purchases', 'item_id', item_id FROM purchases ANTI JOIN item_catalog USING (item_id)
    UNION ALL SELECT 'item_catalog', 'category_id', category_id
    FROM item_catalog ANTI JOIN item_categories USING (category_id)
    UNION ALL SELECT 'item_categories', 'parent_category_id', c.parent_category_id
    FROM item_categories c ANTI JOIN item_categories p ON c.parent_category_id = p.category_id)
SELECT *, count(*) AS orphan_rows FROM links WHERE missing_id IS NOT NULL GROUP BY ALL"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete banned accounts, discontinued items and root categories, and return all affected records."""
    delete_predicates = {
        "user_accounts": "status = 'banned'",
        "item_catalog": "status = 'discontinued'",
        "item_categories": "parent_category_id IS NULL",
    }
    return maintenance.apply_deletions(
        spark, data_dir, scratch_path(spark, "survivors"), delete_predicates
    )


CASCADE_DELETE_SQL = """
WITH users AS (SELECT user_id FROM user_accounts WHERE status = 'banned'),
items AS (SELECT item_id FROM item_catalog WHERE status = 'discontinued'),
tops AS (SELECT category_id FROM item_categories WHERE parent_category_id IS NULL),
effects(table_name, record_id, action) AS (
    SELECT 'user_accounts', user_id, 'deleted' FROM users
    UNION ALL SELECT 'item_catalog', item_id, 'deleted' FROM items
    UNION ALL SELECT 'item_categories', category_id, 'deleted' FROM tops
    UNION ALL SELECT 'item_categories', category_id, 'set_null' FROM item_categories
    WHERE parent_category_id IN (FROM tops)
    UNION ALL SELECT 'ratings', rating_id, 'cascaded' FROM ratings
    WHERE user_id IN (FROM users) OR item_id IN (FROM items)
    UNION ALL SELECT 'purchases', transaction_id, 'cascaded' FROM purchases
    WHERE user_id IN (FROM users) OR item_id IN (FROM items)
    UNION ALL SELECT 'served_lists', recommendation_id, 'cascaded' FROM served_lists WHERE user_id IN (FROM users))
SELECT *, count(*) AS row_count FROM effects GROUP BY ALL"""


def catalog_load_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged items with column defaults applied, including the rejection reason for quarantined rows."""
    items = maintenance.load_catalog(
        read_table(spark, data_dir, "item_catalog"),
        scratch_path(spark, "items"),
        LOAD_TIME,
    )
    return items.select(
        "item_id", "status", "stock_quantity", "created_at", "price", "reason"
    )


VALIDATED_ITEMS_SQL = """
SELECT item_id, coalesce(c.status, 'available') AS status, coalesce(stock_quantity, 0) AS stock_quantity,
       coalesce(created_at, TIMESTAMP '2024-04-01') AS created_at, price,
       CASE WHEN item_name IS NULL THEN 'no_name' WHEN length(item_name) > 255 THEN 'long_name'
            WHEN category_id IS NULL THEN 'no_category' WHEN price IS NULL THEN 'no_price'
            WHEN c.status NOT IN ('available', 'unavailable', 'discontinued') THEN 'bad_status' END AS reason
FROM item_catalog c"""


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and path, with its direct and subtree item counts."""
    return roll_up_categories(
        read_table(spark, data_dir, "item_categories"),
        read_table(spark, data_dir, "item_catalog"),
    )


CATEGORY_TREE_SQL = """
WITH RECURSIVE tree AS (
    SELECT category_id, [category_id] AS ids, category_name AS category_path FROM item_categories c
    WHERE NOT EXISTS (FROM item_categories p WHERE p.category_id = c.parent_category_id)
    UNION ALL
    SELECT c.category_id, list_append(ids, c.category_id), category_path || ' > ' || category_name
    FROM item_categories c JOIN tree ON c.parent_category_id = tree.category_id),
own AS (
    SELECT category_id, count(item_id) AS own_items
    FROM item_categories LEFT JOIN item_catalog USING (category_id) GROUP BY ALL),
beneath AS (
    SELECT category_id, sum(own_items)::BIGINT AS subtree_items
    FROM (SELECT unnest(ids) AS category_id, own_items FROM tree JOIN own USING (category_id)) GROUP BY ALL)
SELECT category_id, ids[1] AS root_id, (len(ids) - 1)::INT AS depth, category_path, own_items, subtree_items
FROM own LEFT JOIN tree USING (category_id) LEFT JOIN beneath USING (category_id)"""


def item_attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its category name and ``ITEM_ATTRIBUTES`` pivoted into columns."""
    categories = read_table(spark, data_dir, "item_categories").select(
        "category_id", "category_name"
    )
    items = pivot_attributes(
        read_table(spark, data_dir, "item_catalog"), ITEM_ATTRIBUTES
    )
    return items.join(categories, "category_id", "left").select(
        "item_id", "category_name", *ITEM_ATTRIBUTES, "other_keys"
    )


ITEM_ATTRIBUTES_SQL = """
SELECT item_id, category_name,
       [a.attribute_value FOR a IN attributes IF a.attribute_key = 'color'][-1] AS color,
       [a.attribute_value FOR a IN attributes IF a.attribute_key = 'brand'][-1] AS brand,
       [a.attribute_value FOR a IN attributes IF a.attribute_key = 'material'][-1] AS material,
       [a.attribute_value FOR a IN attributes IF a.attribute_key = 'weight_g'][-1] AS weight_g,
       coalesce(list_unique([a.attribute_key FOR a IN attributes
                             IF a.attribute_key NOT IN ('color', 'brand', 'material', 'weight_g')]), 0)::INT
                                  AS other_keys
FROM item_catalog LEFT JOIN item_categories USING (category_id)"""


def tag_and_role_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the item-tag and user-role bridge tables, with each label's ID and owner count."""
    catalog, accounts = (
        read_table(spark, data_dir, name) for name in ("item_catalog", "user_accounts")
    )
    return maintenance.build_bridges(catalog, accounts, scratch_path(spark, "bridges"))


BRIDGE_TABLES_SQL = """
WITH links(bridge, owner_id, label) AS (
    SELECT 'item_tag', item_id, unnest(string_split(tags, ',')) FROM item_catalog
    UNION SELECT 'user_role', user_id, unnest(role_names) FROM user_accounts)
SELECT *, dense_rank() OVER (PARTITION BY bridge ORDER BY label) - 1 AS label_id,
       count(*) OVER (PARTITION BY bridge, label) AS owner_count
FROM links WHERE label <> ''"""


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pre-March ratings, upsert later ones in batches, and return the net change for each user-item pair."""
    ratings = read_table(spark, data_dir, "ratings")
    rated_at = F.col("rated_at")
    batch_starts = [moment(start) for start in UPDATE_BATCH_STARTS]
    store = maintenance.RatingStore(
        VersionedTable(spark, scratch_path(spark, "ratings"))
    )
    store.merge(ratings.where(rated_at < batch_starts[0]))
    initial_ratings = store.read().select(
        *USER_ITEM_KEYS,
        F.col("rating").alias("previous_rating"),
        F.col("rating_id").alias("previous_id"),
    )
    for start, end in zip(batch_starts, batch_starts[1:]):
        store.merge(ratings.where((rated_at >= start) & (rated_at < end)))
    store.merge(ratings.where(rated_at >= batch_starts[-1]))

    is_updated = F.col("previous_id") != F.col("rating_id")
    action = (
        F.when(F.isnull("previous_id"), "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
    return (
        store.read()
        .join(initial_ratings, USER_ITEM_KEYS, "left")
        .withColumn("action", action)
        .drop("previous_id")
    )


MERGED_RATINGS_SQL = """
SELECT user_id, item_id, arg_max(r.rating, (r.rated_at, r.rating_id)) AS rating,
       arg_max(r.rating_id, (r.rated_at, r.rating_id)) AS rating_id, max(r.rated_at) AS rated_at,
       arg_max(r.rating, (r.rated_at, r.rating_id)) FILTER (r.rated_at < TIMESTAMP '2024-03-01') AS previous_rating,
       CASE WHEN min(r.rated_at) >= TIMESTAMP '2024-03-01' THEN 'inserted'
            WHEN max(r.rated_at) >= TIMESTAMP '2024-03-01' THEN 'updated' ELSE 'unchanged' END AS action
FROM ratings r WHERE r.rating BETWEEN 1 AND 5 GROUP BY user_id, item_id"""
