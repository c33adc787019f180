"""Preparation of language-model training text: filters, deduplication, scoring and tokenising."""
