"""Preparation of language-model training data: language, quality, duplicates, mixing, tokens and search."""
