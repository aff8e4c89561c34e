"""Corpus preparation for training text models: filtering, de-duplication, tokenising and packing."""
