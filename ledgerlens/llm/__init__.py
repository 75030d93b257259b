"""Preparation of training corpora: scoring, cleaning, de-duplication, mixing, tokenizing and search."""
