"""Queries about residents' complaints."""
