"""Preparation of text for language models: filters, deduplication, tokens, packing and vector search."""
