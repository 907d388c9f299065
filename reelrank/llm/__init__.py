"""Operators that turn a crawled corpus into training data for language models.

This package builds on the library's shared helpers; nothing outside it depends on it.
"""
