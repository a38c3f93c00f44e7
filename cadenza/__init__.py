"""cadenza: a Spark-native catalog of musical works.

The library turns raw records of musical works into one clean catalog. It
reads a bulk recordings export and uploaded CSV, JSON and XML work lists,
maps them to a canonical schema, normalizes titles and artist names,
derives business keys, removes duplicates within and across loads, holds
back data that fails quality checks, and serves lookups and paged listings.
Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
