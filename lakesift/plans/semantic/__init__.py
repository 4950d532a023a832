"""Queries that infer the semantic types of columns."""
