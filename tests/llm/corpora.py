"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.storage import create_local_df
from tastemill.sources.tables import get_table_path

PAGE_SCHEMA = "page_id long, url string, html string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "words lines chunk digest row carried count node n_words failure_bits kept spans ids grade".split()
_SYLLABLES = "ba ke li mo nu ra se ti vo wu an el ir on ur é ñu öl".split()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, about a quarter of which are stop words."""
    stop_words = ("the", "of", "and", "a", "to")
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int = 120) -> str:
    """Generate ``count`` random words, grouped into sentences and lines."""
    words = generate_words(random.Random(seed), count)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank, long and non-ASCII texts, duplicates, and one id with two texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "one"),
        (5, "ONE"),
        (6, generate_text(1)),
        (6, generate_text(1)),
        (7, generate_text(1)),
        (8, generate_text(2)),
        (8, generate_text(3)),
        (None, generate_text(3)),
        (None, generate_text(4)),
        (None, None),
        (
            -9,
            "Ärger\xa0über 日本語 😀 nul\x00byte ▁mark\u2028next  \r\n\r\n"
            + generate_text(2),
        ),
        (2**62, generate_text(5, 30_000)),
        (11, "x" * 20_000),
        (12, "again and " * 300),
    ]


def make_edge_case_pages() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows covering nulls, duplicate rows and payloads, and URLs and payloads that mimic WARC syntax."""
    return [
        (1, "https://example.com/a", "<p>same</p>"),
        (9, "https://example.com/b", "<p>same</p>"),
        (9, "https://example.com/b", "<p>same</p>"),
        (None, "https://example.com/c", "<p>same</p>"),
        (None, "https://example.com/d", "<p>nameless</p>"),
        (2, None, None),
        (3, "", ""),
        (
            4,
            "http://exämple.org/ü ö\r\nWARC-Type: revisit\t",
            "\r\n\r\nWARC/1.1\r\n\r\n日本語 😀\x00",
        ),
        (
            5,
            "not a url",
            "<article>" + "<p>" + generate_text(1, 40_000).replace("\n", "</p><p>"),
        ),
        (-6, "https://example.com/" + "long/" * 500, "<div>" * 5000 + "deep"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` rows."""
    records = [
        (
            doc_id,
            text,
            "en" if doc_id else None,
            "web" if text else None,
            len(text or ""),
        )
        for doc_id, text in rows
    ]
    return create_local_df(
        spark,
        records,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    edge_case_columns = {"a.b": F.lit(1), "by name": F.create_map(F.lit("k"), F.lit(1))}
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES} | edge_case_columns
    )


def run_corpus_sql(sql: str, folder: str) -> duckdb.DuckDBPyConnection:
    """Run ``sql`` in DuckDB against the ``documents`` and ``pages`` tables in ``folder``."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        path = Path(get_table_path(folder, name))
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)
