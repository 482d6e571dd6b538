"""shoplens: online-store analytics on Spark.

Loads an online shop's export (products, website sessions, pageviews, orders,
order items and refunds), validates it, builds a star schema of three
dimensions and five facts, and answers sales, traffic, product and refund
questions. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans each job as a whole and it runs the same way on a laptop or a
large cluster.
"""

from shoplens.sources.store import Store, read_store

__all__ = ["Store", "read_store"]
