"""Reusable transformations that take DataFrames and return DataFrames or a `Change`, without publishing output."""
