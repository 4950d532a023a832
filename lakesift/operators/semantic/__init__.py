"""Infer semantic column types from patterns, vocabularies and keywords, and evaluate the predictions."""
