import pytest

from tastemill.llm.unigram import UnigramModel
from tastemill.sources.storage import create_local_df
from tastemill.sources.tables import get_table_path
from tests.llm.corpora import (
    PAGE_SCHEMA,
    documents,
    make_edge_case_pages,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def _write_corpus(spark, folder, predicate: str) -> str:
    items = [
        (1, " ".join(generate_text(4).split()[20:50])),
        (2, None),
        (None, ""),
        (3, "Yes."),
    ]
    labels = [(6, 0), (6, 1), (7, 0), (8, None), (None, 1), (1, 1), (404, 1)]
    tables = {
        "documents": documents(spark, make_edge_case_documents()),
        "pages": create_local_df(spark, make_edge_case_pages(), PAGE_SCHEMA),
        "benchmark": create_local_df(spark, items, "item_id long, text string"),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).where(predicate).write.parquet(
            get_table_path(str(folder), name)
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Return a directory with a small edge-case version of every corpus table, including extra columns."""
    return _write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), "true")


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """Return a directory with an empty version of every corpus table."""
    return _write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), "false")


@pytest.fixture(scope="session")
def unigram() -> UnigramModel:
    return UnigramModel.load()
