"""Preparing text corpora for language models: filtering, deduplication, scoring, tokenising, search."""
