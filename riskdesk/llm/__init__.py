"""Preparing text for language-model training: filters, deduplication, mixing, packing and search."""
