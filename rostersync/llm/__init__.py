"""Preparing text and vectors for language-model training: tokens, duplicates, languages, private data, packing."""
