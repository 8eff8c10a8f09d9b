"""Prepare training data for language models: extract, filter, deduplicate, mix, format and pack."""
