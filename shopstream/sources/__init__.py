"""Readers and writers at the edges of the warehouse."""

from shopstream.sources.tables import Tables

__all__ = ["Tables"]
