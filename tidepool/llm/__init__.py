"""Operators for preparing training corpora: deduplication, quality rules,
tokenization, packing and token files over a table of documents."""
