"""Operators for preparing large text corpora: cleaning, deduplication, labelling, mixing and placement."""
