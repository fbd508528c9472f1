"""Operators for preparing large text corpora: cleaning, duplicates, tokens, mixing and shards."""
