import pytest
from pyspark.sql import SparkSession

from tastemill.sources.tables import SCHEMAS, get_table_path
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_spark_session, write_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return get_spark_session()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory with a small edge-case version of every raw table."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for name, rows in generate_edge_case_tables().items():
        write_table(get_table_path(data_dir, name), name, rows)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory with an empty version of every raw table."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        write_table(get_table_path(data_dir, name), name, [])
    return data_dir
