"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators read `doc_id` and `text` from a documents table, or `page_id`, `url` and `html` from a pages table.
Extra columns do not affect them. Nothing else in the library imports this package.
"""
