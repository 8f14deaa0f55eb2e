"""Preparing text corpora for training language models: archiving, cleaning, deduplication, packing."""
