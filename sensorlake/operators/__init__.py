"""Transformations from DataFrames to DataFrames. They know nothing about where their input is stored."""
