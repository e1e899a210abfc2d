"""Preparation of text corpora for language-model training: filters, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage.
"""
