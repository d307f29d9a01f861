"""Common table expressions (CTEs) and SQL helpers shared across queries."""

USER_ITEM_RATINGS_CTE = """
cells AS (
    SELECT user_id, item_id, rating::DOUBLE AS rating FROM ratings WHERE rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) = 1)"""

FACTOR_VECTORS_CTE = """
user_vectors AS (
    SELECT user_id, [x FOR x IN features IF isfinite(x)] AS u
    FROM user_factors WHERE len(features) = 10 AND len(u) = 10),
item_vectors AS (
    SELECT item_id, [x FOR x IN features IF isfinite(x)] AS v
    FROM item_factors WHERE len(features) = 10 AND len(v) = 10)"""

SCORED_RATINGS_CTE = f"""{USER_ITEM_RATINGS_CTE}, {FACTOR_VECTORS_CTE},
scored_cells AS (
    SELECT *, list_dot_product(u, v) AS prediction
    FROM cells JOIN user_vectors USING (user_id) JOIN item_vectors USING (item_id))"""

ITEM_TAGS_CTE = """
item_tags AS (
    SELECT DISTINCT * FROM (SELECT item_id, unnest(string_split(tags, ',')) AS tag FROM item_catalog)
    WHERE tag <> '')"""

TAG_SIMILARITIES_CTE = f"""{ITEM_TAGS_CTE},
sized_tags AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM item_tags),
tag_similarities AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*)::INT AS shared_tags,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized_tags a JOIN sized_tags b ON a.tag = b.tag AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.size, b.size)"""

LIST_ENTRIES_CTE = """
elements AS (
    SELECT recommendation_id, unnest(items) AS element, generate_subscripts(items, 1) AS place
    FROM (SELECT *, CASE WHEN json_valid(recommended_items) THEN json_extract(recommended_items, '$[*]') END AS items
          FROM served_lists)),
first_entries AS (
    SELECT recommendation_id, try_cast(element ->> 'item_id' AS BIGINT) AS item_id, min(place) AS place,
           arg_min(try_cast(element ->> 'score' AS DOUBLE), place) AS score
    FROM elements
    WHERE json_type(element, '$.item_id') IN ('BIGINT', 'UBIGINT')
      AND json_type(element, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY ALL),
entries AS (
    SELECT recommendation_id, item_id, score, row_number() OVER (PARTITION BY recommendation_id ORDER BY place) AS place
    FROM first_entries WHERE item_id IS NOT NULL)"""

LABELLED_REQUESTS_CTE = """
labelled AS (
    SELECT DISTINCT request_id, requested_at, model_version, prediction AS p, outcome::INT AS y
    FROM inference_log WHERE outcome IS NOT NULL AND isfinite(prediction))"""

# Cast through VARIANT so that duplicate JSON keys resolve to the last value.
JSON_MESSAGES_CTE = """
messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON::VARIANT::JSON END AS body FROM bus_messages)"""


def json_string(path: str) -> str:
    """Build a SQL expression that extracts the JSON string at ``path`` in ``body``, or null for any other type."""
    return f"CASE WHEN json_type(body, '$.{path}') = 'VARCHAR' THEN json_extract_string(body, '$.{path}') END"


def snap_to_zero_sql(expr: str) -> str:
    """Build a SQL expression that replaces ``expr`` with 0 when its absolute value is below 1e-9."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def ranked(
    table: str, key_col: str, id_col: str, limit: int, score_col: str = "score"
) -> str:
    """Build a query ranking the top ``limit`` rows per key; score ties at 9 decimals sort by ascending ``id_col``."""
    return f"""
SELECT {key_col}, (row_number() OVER (PARTITION BY {key_col} ORDER BY round({score_col}, 9) DESC, {id_col}))::INT AS rank,
       * EXCLUDE ({key_col})
FROM {table} QUALIFY rank <= {limit}"""
