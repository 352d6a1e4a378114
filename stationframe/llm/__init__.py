"""Preparation of text for language-model training: classify, clean, deduplicate, pack and store."""
