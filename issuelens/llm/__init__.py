"""Preparing text corpora for training language models: filters, deduplication, safety scans and packing."""
