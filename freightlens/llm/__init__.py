"""Preparing text for language-model training: cleaning, scoring, deduplicating, mixing, packing.

Nothing else in the library imports this subpackage.
"""
