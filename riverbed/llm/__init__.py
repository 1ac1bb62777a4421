"""Operators for preparing text corpora: fingerprints, duplicates, secrets, tokens, mixing and scoring."""
