"""skysales: sales lines enriched with customer and weather feeds, on Spark.

The package reads landed sales lines, a nested customer feed and raw weather
service responses; flattens, cleans and joins them into a wide table with
calendar columns and group totals; answers reports and distribution summaries
over it; validates and loads a four-table mart; and keeps running totals
current with Structured Streaming. Every function takes and returns Spark
DataFrames, so Catalyst plans the whole flow.
"""

__all__ = ["schemas", "session"]
