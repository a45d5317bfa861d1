"""Operators that turn a web crawl into training data: extraction, filtering, deduplication, tokenization and packing."""
