"""Operators that prepare text corpora for training language models.

Each module implements one operator: a function that takes DataFrames and returns a DataFrame. Unless
documented otherwise, an operator returns one row per input row and adds its results as new columns.
Output columns overwrite input columns of the same name, other columns pass through unchanged, and
empty input produces empty output.
"""
