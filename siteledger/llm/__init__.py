"""Operators that prepare a text corpus for training language models.

This package is independent of the inventory jobs: it uses the library's shared helpers, and nothing else in
the library depends on it. ``siteledger.llm.queries`` applies each operator to the tables in a data directory.
"""
