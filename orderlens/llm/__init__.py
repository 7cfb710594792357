"""Operators that turn raw pages and documents into training data for language models.

Row-wise operators preserve all rows and columns and add one struct column, named by their
``into`` argument; an existing column with that name is overwritten. Other operators read only the
columns they specify. Extra input columns therefore never cause name conflicts.
"""
