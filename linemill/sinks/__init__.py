"""Sinks for text reports, scratch tables and incrementally updated tables."""
