"""adrank: daily advertising recommendations on Apache Spark.

From ad impression/click logs and product page-view logs, adrank ranks every
active advertiser's best products per day (by click-through rate and by
views), stores the lists day by day, and answers questions about them for all
advertisers at once. Every operator is a DataFrame -> DataFrame function made
of built-in Spark SQL expressions, so Catalyst plans and distributes the work.

Sub-packages:

* ``adrank.functions``  column expressions: log-day parsing, CTR, ordered lists
* ``adrank.sources``    readers and writers with fixed schemas (Parquet, CSV, JDBC)
* ``adrank.operators``  the DataFrame operators (scoring, list analytics, quality)
* ``adrank.plans``      end-to-end jobs over a folder of tables (daily run, backfill)
* ``adrank.streaming``  Structured Streaming versions of the counting jobs
"""

__version__ = "0.1.0"
