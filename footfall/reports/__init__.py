"""Analytical reports that take DataFrames and return tables for analysts."""
