"""Preparation of language-model training text: archives, filters, copies, mixing, scoring.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
table folders. Nothing outside this subpackage depends on it.
"""
