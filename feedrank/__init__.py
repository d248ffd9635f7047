"""feedrank: feed-ranking feature, vector and model jobs expressed as Spark DataFrame plans.

Every public operator takes DataFrames (and parameters) and returns a DataFrame; the
``plans`` package composes them into jobs that read the impression logs from a folder.
"""

__version__ = "0.1.0"
