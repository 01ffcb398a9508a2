"""Warehouse layers and reports, each a function of DataFrames."""
