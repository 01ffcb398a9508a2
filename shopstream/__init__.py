"""Streaming commerce warehouse on Spark.

Raw app logs and business change rows (orders, payments, carts, favourites,
refunds, reviews, dimension changes) become a layered warehouse: parsed and
classified logs, order-wide and payment-wide lines, windowed product, province,
visitor and keyword statistics, and the daily dashboard figures built on them.
Every job is a DataFrame function; the same functions run as batch jobs over
Parquet tables and as Structured Streaming queries.
"""

from shopstream.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
