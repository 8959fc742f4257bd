"""Preparation of text corpora for training language models: filtering,
deduplication, mixing, formatting and packing of documents at cluster scale."""
