"""Operators for preparing language-model training text: scoring, formatting, filtering, de-duplication, tokens."""
