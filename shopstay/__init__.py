"""shopstay: retail-order and hotel-booking analytics as lazy Spark DataFrame jobs.

Every analysis is a function from DataFrames to a DataFrame; nothing is collected
to the driver. ``shopstay.jobs`` wraps each analysis as ``job(spark, folder)``
reading the Parquet tables under ``folder``.
"""

__all__ = ["jobs"]
