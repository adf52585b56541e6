"""Operators for preparing language-model training data: deduplication,
filtering, archives, extraction, scoring and tokenisation of whole corpora."""
