"""Ratings analytics on Spark: load, profile, split, fit, compare and recommend."""

__version__ = "0.1.0"
