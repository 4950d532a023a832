"""Queries that profile and audit the files of the lake."""
