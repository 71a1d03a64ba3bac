"""Operators that clean, deduplicate, score, shard and pack text corpora for language-model training."""
