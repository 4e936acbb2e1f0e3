"""Spark jobs that turn raw text lines into reports on titles, links, posts and visits."""

__version__ = "0.1.0"
