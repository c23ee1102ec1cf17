"""Transformations from DataFrames to DataFrames. They know nothing about where their rows are stored."""
