"""Operators that prepare text corpora for model training: scoring, deduplication, scanning, tokens, packing."""
