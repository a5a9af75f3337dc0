"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator and documents its algorithm. Nothing else in the library depends
on this package. Operators that add columns overwrite input columns of the same name and preserve
all others.
"""
