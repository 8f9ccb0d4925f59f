"""Operators that prepare text corpora for training language models: cleaning, deduplication, encoding, packing.

Nothing outside this package imports it.
"""
