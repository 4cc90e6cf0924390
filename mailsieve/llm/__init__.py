"""Prepare training data for language models: extract, filter, deduplicate, redact, search, shard and pack text."""
