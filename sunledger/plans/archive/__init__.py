"""Maintaining and summarising the forecast archive."""
