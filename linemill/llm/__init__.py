"""Operators that prepare a text corpus for training a language model.

Input documents have an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, each row is a separate document even if its id is null or duplicated, null text is
treated as empty, other columns have no effect regardless of their names, and empty input produces
empty output.
"""
