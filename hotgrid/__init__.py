"""Spatial range and distance queries and taxi hot-spot analysis on Spark DataFrames."""
