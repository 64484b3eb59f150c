"""kassa: retail sales analytics on Apache Spark.

Loads city, branch, product and sales data into validated tables, ranks stores, warehouses,
products and cities by units sold, profiles demand by hour and weekday, classes products by
exact quantiles of their totals, and ingests branch sales CSV files in batch or as a stream.

Every report is a function from DataFrames to a DataFrame built from Spark's own column
expressions, so Catalyst plans it and the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
