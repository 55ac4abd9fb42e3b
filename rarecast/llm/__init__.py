"""Operators for preparing text corpora as training data.

Every operator takes a DataFrame and the names of the columns to read, and selects only those, so
other columns may have any name. A null text counts as an empty one.
"""
