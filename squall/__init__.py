"""squall: a PySpark engine for finding, classifying and summarising extreme wind
events in minute-resolution weather-station data.

Every operator takes and returns Spark DataFrames; the query-level jobs in
:mod:`squall.plans.jobs` read a folder of Parquet tables and compose them.
"""

__version__ = "0.1.0"
