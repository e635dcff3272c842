"""Prepare a text corpus for training language models: filtering, deduplication, scoring, formatting and packing."""
