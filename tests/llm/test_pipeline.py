"""Test the corpus pipeline end to end. All texts and the PII in them are synthetic."""

import corpus_pipeline
from tastemill.llm.tables import read_corpus_table
from tastemill.llm.unigram import decode_documents
from tastemill.sources.storage import create_local_df
from tastemill.sources.tables import get_table_path
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows


def test_pipeline_applies_every_stage(spark, tmp_path, unigram):
    benchmark_text = generate_text(9, 30)
    rows = [
        (1, generate_text(1, 300).upper()),
        (2, generate_text(1, 300)),
        (3, generate_text(1, 300) + " One more line."),
        (4, "Too short."),
        (5, generate_text(2) + " " + benchmark_text),
        (6, generate_text(3) + " Write to someone@example.com today."),
        (7, generate_text(4)),
    ]
    documents(spark, rows).write.parquet(get_table_path(str(tmp_path), "documents"))
    benchmark_df = create_local_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(get_table_path(str(tmp_path), "benchmark"))
    expected = [
        (2, generate_text(1, 300)),
        (6, generate_text(3) + " Write to [EMAIL] today."),
        (7, generate_text(4)),
    ]
    assert_same_rows(
        decode_documents(corpus_pipeline.run(spark, str(tmp_path)), unigram), expected
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_corpus):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    results = [stage(spark, docs_df, odd_corpus) for _, stage in corpus_pipeline.STAGES]
    assert [
        len(make_edge_case_documents()) - len(result.collect()) for result in results
    ] == [8, 5, 1, 0, 0]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
