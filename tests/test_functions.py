"""Tests for column expressions using hand-picked values."""

import csv
import io
import math
import random
import sys
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.functions import features, json_values, scalars, vectors
from tastemill.functions.csv_text import csv_fields, split_csv_records
from tastemill.sources.storage import create_local_df
from tests.support import collect_rows, session_settings

X = "x"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(build_expr, values, dtype="string"):
        df = create_local_df(spark, [(value,) for value in values], f"{X} {dtype}")
        return [
            row[0]
            for row in collect_rows(df.select(build_expr(F.col(X)).alias("result")))
        ]

    return evaluate_expression


@pytest.mark.parametrize(
    ("values", "lower", "upper", "expected"),
    [
        ([150.0, 0.0, 200.0, 300.0, -100.0], 0, 200, [0.75, 0, 1, 1.5, -0.5]),
        ([-10.0, -20.0, -30.0], -30, -10, [1, 0.5, 0]),
        ([0.99, 1.0, 1.01], 0.99, 1.01, [0, 0.5, 1]),
        ([1e-10], 0, 1e-10, [1]),
        ([100.0, 7.0, None], 100, 100, [0, 0, None]),
        ([math.inf, -math.inf, math.nan, None], 0, 100, [1, 0, math.nan, None]),
        ([sys.float_info.max, 0.0], -sys.float_info.max, sys.float_info.max, [1, 0.5]),
        ([], 0, 1, []),
    ],
)
def test_min_max_scale(evaluate, values, lower, upper, expected):
    scaled = evaluate(
        lambda x: features.min_max_scale(x, lower, upper), values, "double"
    )
    assert scaled == pytest.approx(expected, nan_ok=True)


def test_min_max_scale_rejects_reversed_bounds(spark):
    with pytest.raises(ValueError, match="Invalid range"):
        features.min_max_scale(F.lit(75.0), 200, 100)


def test_date_and_integer_parsing_is_strict(evaluate):
    assert evaluate(
        scalars.parse_date, ["2024-02-29", "2023-02-29", "2024-2-9", "2024-01-01 "]
    ) == [
        date(2024, 2, 29),
        None,
        None,
        None,
    ]
    assert evaluate(
        lambda x: scalars.parse_date(x, "dd/MM/yyyy"), ["29/02/2024", "soon"]
    ) == [date(2024, 2, 29), None]
    assert evaluate(
        scalars.parse_integer, ["-007", "+1", " 1", "1.0", str(2**63)]
    ) == [-7, None, None, None, None]


def test_timestamp_literal_ignores_session_time_zone(spark):
    noon = datetime(2024, 3, 10, 12)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        row = (
            spark.range(1)
            .select(
                scalars.moment(noon),
                scalars.moment(noon.replace(tzinfo=timezone(timedelta(hours=2)))),
            )
            .first()
        )
    assert tuple(row) == (noon, noon - timedelta(hours=2))


def test_json_conversion_requires_matching_type(evaluate):
    def apply_converters(json_col):
        value = json_values.parse_object(json_col, json_values.record_type("a"))["a"]
        converters = (
            json_values.as_string,
            json_values.as_integer,
            json_values.as_number,
        )
        return F.array(*(convert(value).cast("string") for convert in converters))

    cases = {
        '{"a": "7"}': ["7", None, None],
        '{"a": 7}': [None, "7", "7.0"],
        '{"a": 7.0}': [None, None, "7.0"],
        '{"a": true}': [None, None, None],
        '{"a": 1, "a": "last"}': ["last", None, None],
        '{"b": {"c": 1, "c": 2}, "a": 1}': [None, "1", "1.0"],
        '{"a": NaN}': [None, None, None],
        '{"a": 1}, {"a": 2}': [None, None, None],
    }
    assert evaluate(apply_converters, list(cases)) == list(cases.values())


def test_csv_parsing_matches_standard_library(evaluate):
    rng = random.Random(5)
    tokens = ["a", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "é🙂"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(2000)]
    texts.append('"' + 'x""' * 100_000 + '",' + "y," * 100_000)
    expected = [
        [record for record in csv.reader(io.StringIO(content, newline="")) if record]
        for content in texts[:-1]
    ]
    expected.append([['x"' * 100_000, *["y"] * 100_000, ""]])
    assert (
        evaluate(lambda x: F.transform(split_csv_records(x), csv_fields), texts)
        == expected
    )


def test_vector_arithmetic(spark):
    a, b = np.random.default_rng(1).normal(size=(2, 25))
    df = create_local_df(
        spark, [(a.tolist(), b.tolist())], "a array<double>, b array<double>"
    )
    row = df.select(
        *(
            function("a", "b", 25)
            for function in (vectors.dot, vectors.squared_distance, vectors.cosine)
        )
    ).first()
    assert list(row) == pytest.approx(
        [a @ b, (a - b) @ (a - b), a @ b / np.linalg.norm(a) / np.linalg.norm(b)]
    )


def test_hash_normal_vector_depends_only_on_key(spark):
    def generate_vectors(num_partitions):
        vector = vectors.hash_normal_vector("id", size=10, deviation=0.1).alias(
            "vector"
        )
        return np.array(
            [
                values
                for _, values in sorted(
                    collect_rows(
                        spark.range(0, 3000, 1, num_partitions).select("id", vector)
                    )
                )
            ]
        )

    values = generate_vectors(1)
    assert np.array_equal(values, generate_vectors(7))
    assert abs(values.mean()) < 0.003 and abs(values.std() - 0.1) < 0.003
    assert np.abs(np.corrcoef(values.T) - np.eye(10)).max() < 0.08


def test_parse_objects_returns_null_for_json_encoded_string_in_mixed_array(spark):
    json_array = r"""["{\"id\":1}", {"id": 5, "x": 1, "x": 2}, "\\", null, [{"id": 6}], {"id": 7, "y": "\"}"}]"""
    df = create_local_df(spark, [(json_array,)], "text string")
    ids = json_values.parse_objects(F.col("text"), "struct<id int>")["id"]
    assert collect_rows(df.select(ids)) == [([None, 5, None, None, None, 7],)]
