"""Preparation of training text: quality, duplicates, secrets, mixing, tokens and search."""
