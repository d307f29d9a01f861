"""Feedback loop that updates the user store from stored ratings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.documents import FEEDBACK_FIELDS, feedback_entries
from tastemill.operators.feedback import (
    build_update_report,
    compute_user_statistics,
    with_average_rating,
)
from tastemill.sources.files import read_text_files
from tastemill.sources.storage import materialize_with_metrics
from tastemill.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def run_feedback_loop(
    spark: SparkSession, feedback_store: str, user_store: str
) -> DataFrame:
    """Apply the JSON feedback files in ``feedback_store`` to the versioned accounts table at ``user_store``."""
    accounts = VersionedTable(spark, user_store).read()
    if accounts is None:
        raise FileNotFoundError(f"There is no user store at {user_store}")
    return apply_feedback(read_text_files(spark, feedback_store), accounts, user_store)


def apply_feedback(files: DataFrame, accounts: DataFrame, user_store: str) -> DataFrame:
    """Write ``accounts`` with each user's mean rating as a new user store version and return a per-user report.

    The store is unchanged if there is no valid feedback.
    """
    is_invalid = F.greatest(*map(F.isnull, FEEDBACK_FIELDS))
    entries, entry_counts = materialize_with_metrics(
        feedback_entries(files), invalid=F.count_if(is_invalid)
    )
    user_stats = compute_user_statistics(entries.where(~is_invalid))
    if entry_counts["rows"] > entry_counts["invalid"]:
        store = VersionedTable(accounts.sparkSession, user_store)
        store.replace(with_average_rating(accounts, user_stats), "feedback")
        accounts = store.read()

    is_unknown = F.col("outcome") == "unknown_user"
    report, user_counts = materialize_with_metrics(
        build_update_report(user_stats, accounts), unknown=F.count_if(is_unknown)
    )
    log.info(
        "%d of %d feedback entries are invalid",
        entry_counts["invalid"],
        entry_counts["rows"],
    )
    log.info(
        "%d users gave feedback, %d of them unknown",
        user_counts["rows"],
        user_counts["unknown"],
    )
    return report
