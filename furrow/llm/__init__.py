"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- words are delimited by ASCII whitespace, and null text is treated as an empty string;
- an operator that adds columns replaces input columns of the same name and keeps all others.
"""
