"""Job entry points for the corpus operators. Jobs take only tables, paths and scalar settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import (
    capture_index,
    contamination,
    main_text,
    pii,
    quality,
    toxicity,
    unigram,
    warc,
)
from tastemill.llm.page_examples import generate_labelled_pages
from tastemill.llm.pii_examples import generate_labelled_examples

POLICIES = {
    policy.version: policy
    for policy in (quality.BASE, quality.STANDARD, quality.STRICT)
}


def archive_pages(pages: DataFrame, crawl: str) -> DataFrame:
    """Write pages as WARC archives with a capture index in the ``crawl`` directory, and return the captures."""
    captures = warc.write_records(pages, f"{crawl}/archives")
    capture_index.build_index(captures, f"{crawl}/index")
    return captures


def index_archives(spark: SparkSession, crawl: str) -> DataFrame:
    """Build the capture index for the existing WARC files under ``<crawl>/archives``, and return the captures."""
    captures = warc.scan_captures(spark, f"{crawl}/archives")
    capture_index.build_index(captures, f"{crawl}/index")
    return captures


def fetch_urls(urls: DataFrame, crawl: str) -> DataFrame:
    """Return the archived records for every ``url`` in ``urls``."""
    return _fetch_records(urls.select(capture_index.page_prefix(F.col("url"))), crawl)


def fetch_site(spark: SparkSession, host: str, crawl: str) -> DataFrame:
    """Return the archived records for a host and all of its subdomains."""
    return _fetch_records(
        spark.range(1).select(F.explode(capture_index.site_prefixes(F.lit(host)))),
        crawl,
    )


def extract_articles(pages: DataFrame, labelled: str | None = None) -> DataFrame:
    """Extract each page's main text with a labeller trained on the Parquet table ``labelled`` or built-in layouts."""
    spark = pages.sparkSession
    examples = (
        spark.read.parquet(labelled) if labelled else generate_labelled_pages(spark)
    )
    return main_text.extract_main_text(pages, main_text.fit_labeller(examples))


def judge_quality(
    documents: DataFrame, ledger: str, policy: str = quality.STANDARD.version
) -> dict[str, DataFrame]:
    """Return a policy's verdicts and rule ablations. Metrics are computed only if none exist at the ``ledger`` path."""
    if policy not in POLICIES:
        raise ValueError(
            f"Unknown policy {policy!r}; expected one of {', '.join(POLICIES)}"
        )
    metrics = quality.load_or_build_quality_metrics(
        documents.sparkSession, documents, ledger
    )
    rules = POLICIES[policy]
    return {
        "verdicts": quality.apply_policy(metrics, rules),
        "ablations": quality.ablations(metrics, rules),
    }


def score_toxicity(
    documents: DataFrame, labels: DataFrame, column: str = "toxic", tiers: int = 3
) -> DataFrame:
    """Score each document's severity, training on the grades in ``column`` with the highest split into ``tiers``."""
    grades = labels.select("doc_id", F.col(column).cast("int").alias("grade"))
    return toxicity.grade_toxicity(
        documents, toxicity.fit_severity(documents, grades, tiers)
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, edit_percent: int = 20
) -> DataFrame:
    """Drop documents that contain a benchmark item with up to ``edit_percent`` of its words edited."""
    return contamination.drop_contaminated(
        documents, contamination.find_leaks(documents, benchmark, edit_percent)
    )


def mask_personal_data(documents: DataFrame, labelled: str | None = None) -> DataFrame:
    """Redact PII from documents with a tagger trained on the Parquet table ``labelled`` or built-in examples."""
    spark = documents.sparkSession
    return pii.redact(
        documents,
        pii.fit_tagger(
            spark.read.parquet(labelled)
            if labelled
            else generate_labelled_examples(spark)
        ),
    )


def encode(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode each document as piece ids using a SentencePiece model."""
    return unigram.encode_documents(documents, unigram.UnigramModel.load(model_file))


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row of piece ids back to text."""
    return unigram.decode_documents(encoded, unigram.UnigramModel.load(model_file))


def _fetch_records(prefixes: DataFrame, crawl: str) -> DataFrame:
    return warc.read_records(
        capture_index.lookup_captures(prefixes.toDF("prefix"), f"{crawl}/index"),
        f"{crawl}/archives",
    )
