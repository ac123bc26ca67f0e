"""basketlens: e-commerce reporting on Spark DataFrames.

Loads clickstream, sales, city and payment records, cleans and types them,
and computes shopper-behaviour, brand/regional sales and fraud-profile
reports.  Every operator takes and returns a DataFrame and is written with
built-in Spark expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
