"""Command-line entry point for the corpus jobs: ``python -m tastemill.llm``."""

import sys

from tastemill.cli import main
from tastemill.llm import contamination, jobs, near_copies, repeats, token_counts

COMMANDS = (
    jobs.archive_pages,
    jobs.index_archives,
    jobs.fetch_urls,
    jobs.fetch_site,
    jobs.extract_articles,
    jobs.judge_quality,
    jobs.score_toxicity,
    repeats.remove_repeats,
    near_copies.similarity_classes,
    near_copies.drop_near_copies,
    contamination.find_leaks,
    jobs.decontaminate,
    jobs.mask_personal_data,
    jobs.encode,
    jobs.decode,
    token_counts.scan_documents,
)

if __name__ == "__main__":
    sys.exit(main(functions=COMMANDS))
