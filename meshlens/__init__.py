"""meshlens: service-mesh telemetry analytics on Spark.

Request logs and scraped metric samples become counters, histograms, rates and
latency quantiles; a per-series seasonal forecast flags anomalies, which are
combined into ranked incidents.  Every operator is a function from DataFrames
to a DataFrame, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
