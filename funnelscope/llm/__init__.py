"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
`jobs` binds them to the standard tables.
"""
