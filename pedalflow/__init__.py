"""pedalflow: bike-share trip analytics on Spark.

The library loads monthly trip exports from a landing area into a partitioned
Parquet lake, reconciles the two historical file layouts into one unified trip
table, fills in station coordinates from a station seed, runs data-quality
checks, and computes the ridership, membership, duration, hour-of-day and
geographic metrics a dashboard reads.

Everything is a function from DataFrames to DataFrames, so Catalyst sees one
logical plan per job and prunes columns, pushes filters into the Parquet scan
and picks join strategies itself.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
