"""wardlens: incident analytics, risk scoring and case-table upkeep on Spark.

The package is a set of functions from DataFrames to DataFrames. Sources load
tables by column name, operators express each analytic step with the
DataFrame API, plans compose operators into the jobs a data team runs, and
streaming holds the Structured Streaming forms of the continuous jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
