"""Fetching and flattening service responses."""
