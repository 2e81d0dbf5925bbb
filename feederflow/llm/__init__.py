"""Operators for preparing text and vector corpora: deduplication, language
identification, decontamination, sharding, tokenisation and exact search.

Each module holds one operator; ``jobs`` applies them to stored tables."""
