"""Customer propensity analytics on Spark.

The package cleans and joins dirty bank extracts into one feature row per
customer, ranks customers for outreach, scores many prediction sets against
answer keys, trains MLlib baselines and builds stress copies of tables with
controlled defects.  Every operator is a function from DataFrames to
DataFrames (or Columns) so that plans stay declarative and Catalyst can prune,
push down and fuse them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
