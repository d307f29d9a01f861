"""The shop's raw tables, stored at ``<data_dir>/<name>.parquet``. Timestamps are timezone-naive and in UTC."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "bus_messages": """
        message_id bigint, topic string, partition_no int, msg_key string, msg_value string,
        appended_at timestamp_ntz""",
    "ratings": """
        rating_id bigint, user_id bigint, item_id bigint, rating decimal(2,1), review string,
        rated_at timestamp_ntz""",
    "user_accounts": """
        user_id bigint, username string, email string, status string, created_at timestamp_ntz,
        updated_at timestamp_ntz, last_login timestamp_ntz, age int, gender string, country string, city string,
        monthly_income decimal(10,2), role_names array<string>,
        preferences array<struct<preference_key string, preference_value string>>""",
    "item_catalog": """
        item_id bigint, item_name string, item_description string, category_id bigint, genre string, tags string,
        price decimal(10,2), stock_quantity int, status string, created_at timestamp_ntz, updated_at timestamp_ntz,
        attributes array<struct<attribute_key string, attribute_value string>>""",
    "item_categories": """
        category_id bigint, category_name string, parent_category_id bigint, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "item_feed": """
        item_id bigint, source_name string, category string, price decimal(10,2), is_active boolean,
        stock_quantity int, updated_at timestamp_ntz, listed_on string, description string, units_sold int,
        age_days int, import_note string""",
    "purchases": """
        transaction_id bigint, user_id bigint, item_id bigint, transaction_date timestamp_ntz, quantity int,
        list_price decimal(10,2), total_amount decimal(10,2), status string""",
    "served_lists": """
        recommendation_id bigint, user_id bigint, recommender string, model_version string, confidence int,
        recommended_items string, generated_at timestamp_ntz""",
    "inference_log": """
        request_id bigint, requested_at timestamp_ntz, endpoint string, request_body string, status_code int,
        latency_ms int, model_version string, prediction double, outcome boolean""",
    "user_factors": "user_id bigint, features array<double>",
    "item_factors": "item_id bigint, features array<double>",
    "lake_files": "file_path string, modified_at timestamp_ntz, file_text string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream a Parquet table's files, oldest first, processing any backlog in bounded micro-batches."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # The file source requires a directory or a glob; the braces form a glob that also matches a single-file table.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{parent}{slash}{{{name}}}")
    )
