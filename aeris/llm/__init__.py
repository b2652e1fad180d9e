"""Operators that prepare training text: tokenizing, deduplication, mixing, archives and search.

Nothing else in the library imports this package.
"""
