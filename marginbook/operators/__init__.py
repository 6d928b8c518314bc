"""Transformations that take DataFrames or ledgers and return DataFrames without publishing output."""
