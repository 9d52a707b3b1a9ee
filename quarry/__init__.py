"""quarry: batch analytics on Spark DataFrames.

The library is a set of ``DataFrame -> DataFrame`` functions grouped by
domain (ad events, taxi trips, staff tables, passengers, text, images) plus
Spark ML workflows and Structured Streaming jobs built from the same
expressions.  Every function builds a lazy plan; nothing runs until the
caller acts on the result, so Catalyst can prune columns, push filters into
the Parquet scan and plan partial aggregation before each shuffle.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
