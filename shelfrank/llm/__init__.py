"""Prepare a text corpus for language model training: cleaning, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. Executors need ``xxhash``, plus ``tokenizers`` for packing.
"""
