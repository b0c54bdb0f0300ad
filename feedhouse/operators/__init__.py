"""Relational operators: deduplication, merges, history replay, keys, updates."""
