"""Tests for the output of the recommendation, scoring and evaluation jobs, and the CLI that runs them."""

import json
from pathlib import Path

import numpy as np
import pytest

from tastemill import cli
from tastemill.jobs import serving
from tastemill.models.neighborhood import NeighborhoodModel
from tastemill.operators import metrics
from tastemill.operators.ensembles import LinearStack
from tastemill.plans import preparation
from tastemill.plans.evaluation import METRIC_HISTORY_SQL
from tastemill.sources.storage import create_local_df
from tastemill.sources.tables import read_table, get_table_path
from tests.support import assert_same_rows, data_dir, to_pandas, collect_rows, run_sql


def read_output_lines(folder: Path) -> list[str]:
    return [
        line
        for path in sorted(folder.glob("part-*"))
        for line in path.read_text().splitlines()
    ]


def test_stacking_handles_collinear_scores_and_empty_input(spark):
    scores_df = create_local_df(
        spark,
        [(x, 2 * x, 0.1, 1 + x) for x in (1.0, 2.0, 4.0)],
        "a double, b double, c double, rating double",
    )
    assert_same_rows(
        scores_df.select(LinearStack.fit(scores_df, ["a", "b", "c"]).prediction()),
        [(2.0,), (3.0,), (5.0,)],
    )
    assert (
        collect_rows(
            scores_df.select(LinearStack.fit(scores_df.limit(0), ["a"]).prediction())
        )
        == [(None,)] * 3
    )


def test_scoring_requires_model_and_quarantines_invalid_requests(
    spark, odd_dir, tmp_path
):
    requests_df = read_table(spark, odd_dir, "inference_log")
    with pytest.raises(FileNotFoundError, match="No saved model"):
        serving.score_requests(requests_df, f"{tmp_path}/absent", str(tmp_path))
    serving.score_requests(requests_df, odd_dir, str(tmp_path))
    valid_statuses, invalid_statuses = (
        {line.split(",")[1] for line in read_output_lines(tmp_path / name)}
        for name in ("predictions", "invalid")
    )
    assert valid_statuses == {"status", "ok"}
    assert invalid_statuses == {
        "status",
        "not_json",
        "missing_field",
        "bad_type",
        "bad_value",
    }


def test_log_daily_metrics_is_idempotent_for_overlapping_days(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "inference_log")
    serving.log_daily_metrics(log_df.where("month(requested_at) <= 2"), str(tmp_path))
    history_df = serving.log_daily_metrics(
        log_df.where("month(requested_at) >= 2"), str(tmp_path)
    )
    assert_same_rows(history_df, run_sql(METRIC_HISTORY_SQL, odd_dir))


def test_log_daily_metrics_preserves_other_model_versions(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "inference_log")
    serving.log_daily_metrics(log_df.where("model_version = 'v2'"), str(tmp_path))
    history_df = serving.log_daily_metrics(
        log_df.where("model_version IS DISTINCT FROM 'v2'"), str(tmp_path)
    )
    assert_same_rows(history_df, run_sql(METRIC_HISTORY_SQL, odd_dir))


def test_evaluation_report_handles_binary_and_single_class_labels(spark):
    scored_df = create_local_df(
        spark, zip([1, 0, 0, 1], [1.0, 0.0, 1.0, 1.0]), "label int, prediction double"
    )
    assert_same_rows(
        metrics.build_evaluation_report(scored_df),
        [(4, 0.5, 0.0, 0.25, 0.75, 2 / 3, 1.0, 0.8, 0.75, 1, 1, 0, 2)],
    )
    assert collect_rows(
        metrics.build_evaluation_report(scored_df.where("label = 1"))
    ) == [(2, 0.0, *[None] * 11)]


def test_approximate_quartiles_stay_within_rank_error(spark, odd_dir, empty_dir):
    for folder in (data_dir("sf0.1"), odd_dir):
        pdf = to_pandas(preparation.approx_robust_scale(spark, folder)).astype(float)
        amounts = np.sort(pdf.total_amount.dropna())
        for quartile, probability in ((pdf.q1[0], 0.25), (pdf.q3[0], 0.75)):
            ranks = np.flatnonzero(amounts == quartile) + 1
            assert (
                np.abs(ranks - probability * len(amounts)).min()
                <= 0.001 * len(amounts) + 1
            )
        assert np.allclose(
            pdf.scaled, (pdf.total_amount - pdf.q1) / (pdf.q3 - pdf.q1), equal_nan=True
        )
    assert preparation.approx_robust_scale(spark, empty_dir).isEmpty()


def test_cli_runs_jobs_and_queries(spark, odd_dir, tmp_path):
    extract_config = {
        "name": "adults",
        "sql": "SELECT * FROM user_accounts WHERE age > 25",
        "order": ["user_id"],
    }
    options = [
        "--database",
        json.dumps({"location": odd_dir}),
        "--extracts",
        json.dumps(extract_config),
        "--page-size",
        "2",
    ]
    assert (
        cli.main(["extract_database", *options, "--output", f"{tmp_path}/extracts"])
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/extracts/adults").where("page_no = 0").count()
        == 2
    )
    assert (
        cli.main(
            ["constraint_audit", "--data-dir", odd_dir, "--save", f"{tmp_path}/audit"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 19
    options = [
        "--ratings",
        get_table_path(odd_dir, "ratings"),
        "--model-path",
        odd_dir,
        "--output",
        f"{tmp_path}/online",
    ]
    assert (
        cli.main(["update_factors_online", *options, "--save", f"{tmp_path}/factors"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/factors").columns == [
        "side",
        "id",
        "features",
    ]


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path):
    assert (
        cli.main(
            [
                "load_category_summary",
                "--source",
                f"{tmp_path}/absent",
                "--target",
                f"{tmp_path}/out",
                "--tries",
                "1",
            ]
        )
        == 1
    )
    assert "load_category_summary" in cli.build_parser().format_help()
