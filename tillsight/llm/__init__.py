"""Operators that prepare large text collections for training language models.

Every operator takes a DataFrame with an id column and a text column, works on
whole texts and returns a DataFrame. Nothing else in the library depends on
this subpackage.
"""
