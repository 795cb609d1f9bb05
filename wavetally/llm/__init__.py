"""Operators that turn a crawl into training data: filtering, deduplication, mixing and sharding.

Documents are rows with an integer `doc_id` and a `text` column. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
