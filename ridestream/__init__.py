"""ridestream: taxi-trip analytics on Spark DataFrames and Structured Streaming.

The package decodes and validates trip records, places them on a geographic
grid and answers seven questions about a fleet of taxis (frequent routes,
profitable areas, idle time, congestion, tips and a tip forecast).  Every
question is a function from DataFrames to a DataFrame, built from the generic
operators in :mod:`ridestream.operators`; the streaming forms in
:mod:`ridestream.streaming` run the same logic on micro-batches.
"""

__version__ = "0.1.0"
