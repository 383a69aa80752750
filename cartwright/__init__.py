"""cartwright: batch analytics and format conversion for an online shop's retail data on Spark.

The library is organised the way a Spark job is:

* ``sources``   read the retail tables from Parquet, delimited text, JSON, Avro, XML, catalog
                tables, raw export lines and JDBC, always with a declared schema.
* ``functions`` column expressions (money, UTC calendar fields, delimited lines, name prefixes).
* ``operators`` reusable DataFrame transforms (per-order totals, anti joins, dense-rank top-n).
* ``plans``     the reports and conversion jobs themselves.
* ``sinks``     writers for every output format, codec and layout the jobs need.
* ``streaming`` the continuous ingest of the JSON order feed.
"""

__version__ = "0.1.0"
