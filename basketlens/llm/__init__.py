"""Preparing text corpora for training language models: deduplication, cleaning, scoring, mixing."""
