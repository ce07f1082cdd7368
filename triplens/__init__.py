"""triplens: fleet trip and GPS-trace analytics on Spark DataFrames.

Every job is a plain function that takes DataFrames (or a SparkSession and
paths) and returns a lazy DataFrame, so Catalyst plans the whole query.
"""

__version__ = "0.1.0"
