"""Operators for preparing language-model training data: scoring, counting, filtering, deduplicating and packing text."""
