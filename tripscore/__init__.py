"""tripscore: find the best day, airline and destination to fly from historical delay records.

Every job is a Spark DataFrame plan: tables are read with declared schemas, filters are pushed to
the Parquet scan, flights are scored with built-in column expressions and ranked with window
functions. See README.md for the list of jobs.
"""

__version__ = "0.1.0"
