"""Operators that turn raw text into training data for language models.

See ``README.md`` in this folder. Nothing else in the library imports this package.
"""
