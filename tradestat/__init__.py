"""Commodity-trade analytics on Apache Spark.

Reports over international trade records (transaction counts, mean and
highest prices, top commodities), the jobs that produce them from delivered
``;``-separated trade files, data-quality checks, incremental and streaming
loads, and a few statistical and learning tasks over the same tables.

Queries are lazy ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions; jobs (report files, staged tables, loads, streams) write their
output and return what they wrote. ``tradestat.run`` binds every query and
job to a folder of Parquet tables, and ``python -m tradestat`` runs them from
the command line.
"""

__version__ = "0.1.0"
