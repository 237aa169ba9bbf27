"""Preparation of text corpora for training language models: filtering, deduplication, scoring, sharding and packing.

Nothing else in the library depends on this subpackage.
"""
