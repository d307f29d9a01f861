"""Tests for the output of the warehouse and preparation jobs, including after failures and reruns."""

import logging
from datetime import datetime
from decimal import Decimal

import pytest

from tastemill.jobs import maintenance, preparation, warehouse
from tastemill.operators.catalog import roll_up_categories
from tastemill.operators.cleaning_steps import Step
from tastemill.plans.warehouse import CATEGORY_SUMMARY_SQL, PRICE_BANDS_SQL
from tastemill.sources.files import read_csv, write_csv
from tastemill.sources.storage import create_local_df
from tastemill.sources.tables import SCHEMAS, read_table, get_table_path
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture
def feed(odd_dir):
    return get_table_path(odd_dir, "item_feed")


def test_failed_load_is_retried_idempotently(
    spark, feed, odd_dir, tmp_path, monkeypatch
):
    divisors = iter([0, 1])
    monkeypatch.setattr(warehouse, "validate_target", lambda *_: 1 / next(divisors))
    warehouse.load_category_summary(spark, feed, str(tmp_path))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_sql(CATEGORY_SUMMARY_SQL, odd_dir)
    )


def test_unreadable_source_fails_load_and_preserves_existing_target(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "target"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        warehouse.load_category_summary(
            spark, str(tmp_path / "absent"), str(tmp_path / "target"), tries=2
        )
    assert spark.read.parquet(str(tmp_path / "target")).count() == 1


def test_concurrent_loads_isolate_failures(spark, feed, odd_dir, tmp_path):
    sources = {"bad": str(tmp_path / "absent"), "good": feed}
    loads = [
        warehouse.LoadPaths(
            name, source, f"{tmp_path}/{name}/table", f"{tmp_path}/{name}/report"
        )
        for name, source in sources.items()
    ]
    expected_bands = run_sql(PRICE_BANDS_SQL, odd_dir)
    result_df = warehouse.load_concurrently(spark, loads)
    assert_same_rows(
        result_df,
        [
            ("bad", "failed", *[None] * 5),
            *(("good", "ok", *row) for row in expected_bands),
        ],
    )
    assert_same_rows(
        read_csv(
            spark,
            loads[1].report,
            result_df.drop("source_name", "status").schema,
            header=False,
        ),
        expected_bands,
    )


def test_load_tolerates_missing_source_columns(spark, tmp_path):
    create_local_df(
        spark,
        [(1, True), (1, False), (None, True)],
        "item_id bigint, is_active boolean",
    ).write.parquet(f"{tmp_path}/in")
    summary_df = warehouse.load_cleaned_summary(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", SCHEMAS["item_feed"]
    )
    assert collect_rows(summary_df) == [("unknown", 1, 0.0)]


def test_load_merged_unions_by_name_and_skips_unreadable_sources(
    spark, tmp_path, caplog
):
    create_local_df(spark, [(1, "a")], "id int, name string").write.parquet(
        f"{tmp_path}/one"
    )
    create_local_df(spark, [(2.5, 2)], "price double, id int").write.parquet(
        f"{tmp_path}/two"
    )
    (tmp_path / "junk").write_text("made-up bytes that are not Parquet")
    spark.range(3).write.parquet(f"{tmp_path}/half")
    (tmp_path / "half" / "part-z.parquet").write_text(
        "a made-up damaged file among good ones"
    )
    sources = [
        f"{tmp_path}/{name}" for name in ("absent", "one", "junk", "half", "two")
    ]
    assert_same_rows(
        warehouse.load_merged(spark, sources, f"{tmp_path}/out"),
        [(1, "a", None), (2, None, 2.5)],
    )
    assert caplog.text.count("Skipping unreadable source") == 3


def test_incremental_load_without_changes_writes_nothing(spark, feed, tmp_path):
    assert warehouse.load_increment(
        spark, feed, f"{tmp_path}/target", f"{tmp_path}/archive", datetime(2030, 1, 1)
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def test_deletions_cascade_or_nullify_foreign_keys(spark, odd_dir, tmp_path):
    maintenance.apply_deletions(
        spark,
        odd_dir,
        str(tmp_path),
        {"user_accounts": "user_id = 2", "item_categories": "category_id IN (3, 9)"},
    )
    expected_sql_by_table = {
        "user_accounts": "FROM user_accounts WHERE user_id <> 2",
        "ratings": "FROM ratings WHERE user_id <> 2",
        "purchases": "FROM purchases WHERE user_id <> 2",
        "served_lists": "FROM served_lists WHERE user_id <> 2",
        "item_catalog": "FROM item_catalog",
        "item_categories": """SELECT * REPLACE (nullif(parent_category_id, 3) AS parent_category_id)
                              FROM item_categories WHERE category_id NOT IN (3, 9)""",
    }
    for table_name, sql in expected_sql_by_table.items():
        assert_same_rows(
            run_sql(f"FROM {table_name}", str(tmp_path)), run_sql(sql, odd_dir)
        )


def test_items_are_either_loaded_or_quarantined(spark, odd_dir, tmp_path):
    catalog_df = read_table(spark, odd_dir, "item_catalog")
    maintenance.load_catalog(catalog_df, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/output={name}")
        for name in ("accepted", "quarantine")
    )
    assert (
        accepted_df.where("reason IS NOT NULL OR created_at IS NULL").isEmpty()
        and quarantined_df.where("reason IS NULL").isEmpty()
    )
    assert accepted_df.count() + quarantined_df.count() == catalog_df.count()


def test_category_rollup_handles_deep_hierarchies_and_cycles(spark):
    chain = [(node, "c", node - 1 if node else None) for node in range(300)]
    categories_df = create_local_df(
        spark,
        [*chain, (400, "x", 401), (401, "y", 400)],
        "category_id bigint, category_name string, parent_category_id bigint",
    )
    rows_by_id = {
        row[0]: row
        for row in collect_rows(
            roll_up_categories(categories_df, categories_df.select("category_id"))
        )
    }
    assert rows_by_id[0] == (0, 0, 0, "c", 1, 300)
    assert rows_by_id[299] == (299, 0, 299, " > ".join("c" * 300), 1, 1)
    assert rows_by_id[400] == (400, None, None, None, 1, None)


def test_clean_listings_logs_removed_duplicates_and_outliers(spark, tmp_path, caplog):
    def make_listing(item_id, price, description):
        return (
            item_id,
            "shop",
            None,
            price,
            True,
            None,
            None,
            "2024-02-30",
            description,
            0,
            item_id,
            "note",
        )

    prices = [Decimal(10), Decimal(11), Decimal(12), Decimal(14), Decimal(900)]
    rows = [
        make_listing(item_id, price, "  TEXT\n") for item_id, price in enumerate(prices)
    ]
    write_csv(
        create_local_df(spark, [*rows, rows[0]], SCHEMAS["item_feed"]), f"{tmp_path}/in"
    )
    with caplog.at_level(logging.INFO, "tastemill"):
        cleaned_df = preparation.clean_listings(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert (
        "Removed 1 duplicates and 1 outliers" in caplog.text
        and "import_note" not in cleaned_df.columns
    )
    assert_same_rows(
        cleaned_df.select("listed_on", "description", "price_scaled", "age_bin"),
        [
            (None, "text", 0.0, 0),
            (None, "text", 0.25, 1),
            (None, "text", 0.5, 3),
            (None, "text", 1.0, 4),
        ],
    )
    with pytest.raises(ValueError, match="typo"):
        preparation.clean_listings(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", drop=["typo"]
        )


def test_clean_csv_infers_schema_from_all_rows_and_applies_steps_in_order(
    spark, tmp_path, caplog
):
    (tmp_path / "in.csv").write_text(
        "id,a.b,day,seen,note,huge,size,blank\n"
        + f"{2**62 + 1},1,03/02/2024,2024-01-01 10:00:00,\xa0Hi ,1,0,\n" * 2
        + '2,,31/02/2024,2024-01-02,HI,2,1,""\n'
        + f"3,2.5,,,  ,{2**63},2,\n"
        + "4,0.5,,,x,4,3,\n"
        + "5,0,,,y,5,900,\n"
    )
    steps = [
        Step("deduplicate"),
        Step("fill"),
        Step("standardize_text"),
        Step("remove_outliers", ["size", "note"]),
        Step("parse_dates", ["day"], "dd/MM/yyyy"),
        Step("scale", ["a.b"]),
        Step("bin", ["size"], 2),
        Step("log", ["huge"]),
    ]
    with caplog.at_level(logging.INFO, "tastemill"):
        report_df = preparation.clean_csv(
            spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", steps
        )
    assert (
        "Removed 1 duplicates" in caplog.text
        and "Removed 1 outliers of size" in caplog.text
    )
    column_stats = {name: stats for name, *stats in collect_rows(report_df)}
    expected_types = [
        "integer",
        "number",
        "text",
        "timestamp",
        "text",
        "number",
        "integer",
        "text",
    ]
    assert [stats[0] for stats in column_stats.values()] == expected_types
    assert column_stats["a.b"][1:] == [4, 1, 0, None, 0, 0.375, 1] and column_stats[
        "note"
    ][1:5] == [4, 0, 1, 2]
    cleaned_df = read_csv(spark, f"{tmp_path}/out", infer_types=False).select(
        "id", "day", "note", "size"
    )
    expected = [
        (str(2**62 + 1), "2024-02-03", "hi", "0"),
        ("2", None, "hi", "0"),
        ("3", None, "", "1"),
    ]
    assert_same_rows(cleaned_df, [*expected, ("4", None, "x", "1")])
    with pytest.raises(ValueError, match="Missing required columns: id"):
        preparation.clean_csv(
            spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", [Step("drop", ["id"])] * 2
        )


def test_cleaning_missing_file_writes_nothing(spark, tmp_path):
    assert (
        preparation.clean_csv(spark, f"{tmp_path}/absent", f"{tmp_path}/out", [])
        is None
    )
    assert (
        preparation.clean_listings(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
        is None
    )
    assert not list(tmp_path.iterdir())


def test_separate_outliers_writes_null_amounts_to_inlier_partition(
    spark, odd_dir, tmp_path
):
    purchases_df = read_table(spark, odd_dir, "purchases")
    outliers_df = preparation.separate_outliers(
        purchases_df, "total_amount", str(tmp_path)
    ).where("iqr_outlier")
    inliers_df = spark.read.parquet(f"{tmp_path}/iqr_outlier=false")
    assert inliers_df.count() + outliers_df.count() == purchases_df.count()
    assert (
        inliers_df.where("total_amount IS NULL").count()
        == purchases_df.where("total_amount IS NULL").count()
        > 0
    )


@pytest.mark.parametrize("output_format", ["parquet", "csv", "json"])
def test_split_dataset_preserves_all_rows_and_never_overwrites(
    spark, odd_dir, tmp_path, output_format
):
    ratings_df = read_table(spark, odd_dir, "ratings")
    write_csv(ratings_df, f"{tmp_path}/in", delimiter="|")
    args = (
        spark,
        f"{tmp_path}/in",
        SCHEMAS["ratings"],
        *(f"{tmp_path}/{name}" for name in "abc"),
    )
    with pytest.raises(ValueError, match="less than 1"):
        preparation.split_dataset(*args, train_ratio=0.7, validation_ratio=0.3)
    splits_df = preparation.split_dataset(
        *args, delimiter="|", output_format=output_format
    )
    assert_same_rows(splits_df.drop("split_name"), collect_rows(ratings_df))
    with pytest.raises(FileExistsError):
        preparation.split_dataset(*args)
