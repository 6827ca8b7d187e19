"""Rain-gauge observation pipeline on Spark.

Turns fixed-width hourly precipitation records and station-history records
into typed fact and dimension tables, checks and repairs their quality flags,
measures missing hours per station-month and totals the months and years whose
data is complete.  Every step is a DataFrame transformation; input and output
locations are always arguments.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
