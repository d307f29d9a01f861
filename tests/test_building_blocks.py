"""Tests for joins, ordering, quantiles, splits and scaling on skewed inputs with many partitions."""

import logging
import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastemill.jobs.preparation import normalize_features
from tastemill.operators import quantiles, relational
from tastemill.operators.cleaning import (
    add_missing_columns,
    drop_columns,
    remove_outliers,
)
from tastemill.operators.encoding import preprocess
from tastemill.operators.features import build_user_features
from tastemill.operators.ordering import paginate, add_running_totals
from tastemill.operators.scaling import equal_width_bin, normalize, compute_column_stats
from tastemill.operators.splitting import split_rows
from tastemill.sources.storage import create_local_df
from tests.support import assert_same_rows, collect_rows, session_settings


@pytest.fixture
def many_partitions(spark):
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def numbers(spark, values):
    return create_local_df(spark, enumerate(values), "id int, x double")


def collect_values(df):
    return [row[1] for row in sorted(collect_rows(df))]


def test_join_aggregates_allows_aqe_skew_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    with session_settings(spark, settings):
        joined_df = relational.join_aggregates(df, df.groupBy("key").count(), "key")
        counts = Counter(row["count"] for row in joined_df.collect())
    assert counts == {20_000: 20_000, 1: 40_000}
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", F.col("id") % 2)
    top_df = relational.top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "2, Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_expand_range_distributes_large_range_across_partitions(spark):
    ranges_df = create_local_df(spark, [(1,), (1_000_000,)], "last bigint")
    expanded_df = relational.expand_range(ranges_df, "n", F.col("last")).withColumn(
        "task", F.spark_partition_id()
    )
    assert tuple(expanded_df.agg(F.count("*"), F.sum("n")).first()) == (
        1_000_001,
        1 + 500_000 * 1_000_001,
    )
    assert expanded_df.groupBy("task").count().agg(F.max("count")).first()[0] < 600_000


@pytest.mark.parametrize("within", [None, "group"])
def test_running_totals_accumulate_across_range_partitions(
    spark, many_partitions, within
):
    rows = [
        (i, [None, "hot", "hot", f"g{i % 17}"][i % 4], i % 7 - 2) for i in range(900)
    ]
    df = create_local_df(spark, rows, "id int, group string, amount int")
    expected = []
    for group in {row[1] for row in rows} if within else [...]:
        group_rows = [row for row in reversed(rows) if group in (..., row[1])]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    assert_same_rows(
        add_running_totals(df, [F.desc("id")], {"total": F.col("amount")}, within),
        expected,
    )


def test_paginate_fills_all_pages_except_last(spark, many_partitions):
    pages_df = paginate(spark.range(0, 7500, 3), "id", 1000)
    assert_same_rows(
        pages_df,
        [(key, position // 1000) for position, key in enumerate(range(0, 7500, 3))],
    )


@pytest.mark.parametrize(
    ("accuracy", "listed"),
    [(10_000, 20_000), (50, 30)],
    ids=["two passes", "narrowing"],
)
def test_quantiles_are_exact(spark, monkeypatch, accuracy, listed):
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", listed)
    values = np.concatenate(
        [np.random.default_rng(2).lognormal(0, 4, 4001), np.full(2000, 1.0)]
    )
    df = numbers(spark, [*values, None, math.nan]).repartition(5)
    probabilities = [0.0, 0.25, 0.5, 0.9001, 1.0]
    distribution = quantiles.compute_distributions(df, ["x"], probabilities)["x"]
    assert [distribution.interpolated(p) for p in probabilities] == pytest.approx(
        np.quantile(values, probabilities), rel=1e-12
    )
    assert [distribution.element(p) for p in probabilities] == list(
        np.quantile(values, probabilities, method="inverted_cdf")
    )


@pytest.mark.parametrize(
    ("method", "strategy", "expected"),
    [
        ("MinMax", "Drop", [0, 1 / 7, 3 / 7, 1]),
        (
            "z-score",
            "drop",
            (np.array([1, 2, 4, 8]) - 3.75) / np.std([1, 2, 4, 8], ddof=1),
        ),
        ("robust", "drop", [0, 1 / 3, 1, 7 / 3]),
        ("L2", "MEDIAN", np.array([1, 2, 4, 8, 3]) / math.sqrt(94)),
        ("log", "mean", np.log1p([1, 2, 4, 8, 3.75])),
    ],
)
def test_normalize_features(spark, caplog, method, strategy, expected):
    with caplog.at_level(logging.WARNING):
        normalized_df = normalize_features(
            numbers(spark, [1, 2, 4, 8, None]), method, strategy, ["x", "absent"]
        )
    assert collect_values(normalized_df) == pytest.approx(expected)
    assert "absent does not exist" in caplog.text


@pytest.mark.parametrize(
    ("method", "strategy"), [("sigmoid", "mean"), ("minmax", "guess")]
)
def test_normalize_features_rejects_unknown_method_or_strategy(spark, method, strategy):
    with pytest.raises(ValueError, match="Unknown"):
        normalize_features(numbers(spark, [1]), method, strategy, ["x"])


def test_constant_and_all_null_columns(spark):
    constant_df = numbers(spark, [0.1] * 30 + [None]).repartition(7)
    assert (
        collect_values(normalize_features(constant_df, "zscore", "mean", ["x"]))
        == [0.1] * 31
    )
    assert collect_values(
        normalize(constant_df, "minmax", ["x"], on_constant="zero")
    ) == [0.0] * 30 + [None]
    all_null_df = create_local_df(spark, [(None, None)], "x double, word string")
    assert collect_rows(preprocess(all_null_df, ["x"], ["word"])) == [(None, None)]


@pytest.mark.parametrize(
    "values", [[0, 2, 2.5, 4, 6, 8, 10], [3, 3]], ids=["edges", "constant"]
)
def test_equal_width_bin_matches_pandas_cut(spark, values):
    df = numbers(spark, [*values, None])
    labels = list("abcde")
    binned_df = df.withColumn(
        "x",
        equal_width_bin(F.col("x"), compute_column_stats(df, ["x"])["x"], 5, labels),
    )
    assert collect_values(binned_df) == [*pd.cut(values, 5, labels=labels), None]


@pytest.mark.parametrize(
    ("rule", "dropped"), [("iqr", {9.0, 1000.0}), ("zscore", {1000.0})]
)
def test_remove_outliers_keeps_nulls_and_boundary_values(spark, rule, dropped):
    values = [0.1] * 10 + [0.3] * 10 + [0.6, -0.2, 9.0, 1000.0, None]
    assert collect_values(remove_outliers(numbers(spark, values), "x", rule)) == [
        x for x in values if x not in dropped
    ]


def test_added_columns_are_typed_and_missing_columns_raise(spark):
    df = numbers(spark, [1])
    assert add_missing_columns(df, "X double, price decimal(10,2)").dtypes == [
        *df.dtypes,
        ("price", "decimal(10,2)"),
    ]
    with pytest.raises(ValueError, match="typo"):
        drop_columns(df, ["x", "typo"])
    with pytest.raises(ValueError, match="user_id, age, gender"):
        build_user_features(df, df)


def test_splits_are_complete_deterministic_and_proportional_with_duplicates(spark):
    df = spark.range(9000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id"))
    fractions = {"train": 0.7, "validation": 0.2}
    baseline, repartitioned, reseeded = (
        Counter(collect_rows(split_rows(input_df, fractions, "test", seed)))
        for input_df, seed in (
            (df, 1),
            (df.repartition(9), 1),
            (df, 2),
        )
    )
    assert baseline == repartitioned != reseeded
    assert Counter(key for key, _ in baseline.elements()) == Counter(
        key for (key,) in collect_rows(df)
    )
    split_sizes = Counter(name for _, name in baseline.elements())
    for name, fraction in {**fractions, "test": 0.1}.items():
        assert abs(split_sizes[name] - 9000 * fraction) <= 1 + 5 * math.sqrt(
            9000 * fraction * (1 - fraction)
        )
