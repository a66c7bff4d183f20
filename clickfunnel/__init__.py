"""Clickstream sessions and conversion funnels on Spark.

Raw collector logs are parsed into a date-partitioned event table, rolled up
into time-ordered sessions (plain or timed paths) stored as versioned runs, and
counted through conversion funnels chosen at query time, in step order alone or
with a time limit between steps.
"""

__version__ = "0.1.0"
