"""CLI tests for the corpus jobs."""

from tastemill import cli
from tastemill.llm.__main__ import COMMANDS
from tastemill.sources.tables import get_table_path
from tests.llm.corpora import make_edge_case_documents
from tests.support import assert_same_rows


def run(command: str, **options: str) -> int:
    return cli.main(
        [command, *(f"--{name}={value}" for name, value in options.items())], COMMANDS
    )


def test_encode_decode_round_trip(spark, odd_corpus, tmp_path):
    assert (
        run(
            "encode",
            documents=get_table_path(odd_corpus, "documents"),
            save=f"{tmp_path}/ids",
        )
        == 0
    )
    assert run("decode", encoded=f"{tmp_path}/ids", save=f"{tmp_path}/texts") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/texts"), make_edge_case_documents()
    )


def test_fetch_site_reads_archived_pages(spark, odd_corpus, tmp_path):
    assert (
        run(
            "archive_pages",
            pages=get_table_path(odd_corpus, "pages"),
            crawl=f"{tmp_path}/crawl",
        )
        == 0
    )
    assert (
        run(
            "fetch_site",
            host="example.com",
            crawl=f"{tmp_path}/crawl",
            save=f"{tmp_path}/site",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/site").count() == 6


def test_judge_quality_selects_policy_by_name(spark, odd_corpus, tmp_path):
    options = {
        "documents": get_table_path(odd_corpus, "documents"),
        "ledger": f"{tmp_path}/ledger",
    }
    assert run("judge_quality", **options, policy="v9") == 1
    assert run("judge_quality", **options, policy="v1", save=f"{tmp_path}/out") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out/ablations").where("enforced").count() == 2
    )
