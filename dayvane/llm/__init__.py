"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. See the package's ``README.md`` for an overview.
"""
