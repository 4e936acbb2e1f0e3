"""Readers for tables and text files, and parsers that convert raw lines to typed columns."""
