"""Transformations of DataFrames and array-packed series histories, independent of storage paths."""
