"""Vocabulary extracted from business names, used for search suggestions."""
