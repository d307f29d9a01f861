"""Corpus preparation for language-model training: archiving, extraction, filtering, deduplication and tokenization."""
