"""Test the predefined queries on sample, edge-case and empty tables."""

from functools import partial

import pytest

from tastemill.llm import queries
from tastemill.llm.tables import read_corpus_table
from tastemill.runtime import gather
from tests.llm.corpora import run_corpus_sql, make_edge_case_documents
from tests.support import assert_same_rows, data_dir, to_pandas

REFERENCE_SQL_BY_QUERY = {
    queries.archive_round_trip: queries.ARCHIVED_PAYLOADS_SQL,
    queries.quality_ledger: queries.QUALITY_MEASUREMENTS_SQL,
    queries.quality_rule_ablations: queries.RULE_ABLATIONS_SQL,
    queries.repeated_passages: queries.WORDS_WITHOUT_REPEATS_SQL,
    queries.jaccard_components: queries.SIMILARITY_COMPONENTS_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.toxicity_grades,
    queries.personal_data,
    queries.unigram_tokens,
    queries.benchmark_leaks,
)


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, odd_corpus, empty_corpus, query):
    def assert_matches_sql(corpus_dir):
        df = query(spark, corpus_dir)
        expected = run_corpus_sql(REFERENCE_SQL_BY_QUERY[query], corpus_dir)
        assert df.columns == [name for name, *_ in expected.description]
        assert_same_rows(df, expected.fetchall())

    gather(
        spark,
        *(
            partial(assert_matches_sql, path)
            for path in (data_dir("sf0.001"), odd_corpus, empty_corpus)
        )
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_returns_one_row_per_document(spark, odd_corpus, empty_corpus, query):
    assert [
        len(query(spark, path).collect()) for path in (odd_corpus, empty_corpus)
    ] == [len(make_edge_case_documents()), 0]


def test_main_texts_returns_no_rows_for_empty_input(spark, empty_corpus):
    result = queries.main_texts(spark, empty_corpus)
    assert (
        result.columns == ["page_id", "url", "text", "n_chars"]
        and result.collect() == []
    )


def test_standard_policy_agrees_with_quality_labels(spark):
    metrics_df = queries.quality_ledger(spark, data_dir("sf0.01")).where(
        "not base_failed"
    )
    labelled = to_pandas(
        metrics_df.join(
            read_corpus_table(spark, data_dir("sf0.01"), "labels"), "doc_id"
        )
    )
    assert (
        labelled.kept[labelled.quality == 1].mean() > 0.99
        and labelled.kept[labelled.quality == 0].mean() < 0.1
    )
