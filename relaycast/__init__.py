"""relaycast: audience, delivery and analytics jobs for bulk messaging campaigns, on Spark.

Every operator takes DataFrames and returns DataFrames. The ``plans`` package binds the
operators to a folder of Parquet tables; ``streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
