"""tradelens: marketplace and retail analytics on Spark DataFrames.

The library turns delimited marketplace and retail exports into typed tables,
computes cancellation rates, demand and sales summaries, prepares features and
trains, evaluates and tunes regression, classification and clustering models.
Every job is a Spark plan: DataFrame and SQL operators for the relational work,
``pyspark.ml`` for model fitting, Structured Streaming for incremental jobs.
"""

__version__ = "0.1.0"
