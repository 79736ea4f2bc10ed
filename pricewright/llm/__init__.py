"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Operators that add columns to a DataFrame preserve
all its rows and other columns, and overwrite any existing column with the same name as an output column.
"""
