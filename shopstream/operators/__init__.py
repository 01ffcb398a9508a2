"""Reusable DataFrame operators that Spark does not ship as one call."""
