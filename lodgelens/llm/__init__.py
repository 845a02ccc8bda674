"""Preparing text corpora for language-model training: cleaning, deduplication, scoring and encoding.

Each module holds one operator with its own interface, and a ``run_*``
function that applies it to the whole table of a data folder.
"""
