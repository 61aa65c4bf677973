"""Preparation of training text: archives, deduplication, filtering, formatting and packing."""
