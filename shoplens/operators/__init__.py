"""Analytic transformations: each takes and returns Spark DataFrames."""
