"""Preparation of language-model training text: scoring, cleaning, deduplication, packing."""
