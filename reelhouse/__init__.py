"""reelhouse: clean, reconcile and report on media catalogs with Spark.

The library turns raw listings of films and series into a typed clean catalog,
applies partner change feeds, parses partner CSV deliveries, and builds count
reports, profiles, graph and text analytics over the result.  Every step is a
DataFrame transform; the caller owns the SparkSession.

Subpackages:

* ``functions``  column expressions (date parsing, lenient numbers, lists, text)
* ``sources``    readers for the catalog tables and partner CSV deliveries
* ``operators``  table-to-table transforms: cleaning, reports, change feeds,
                 data quality, graph, text and model jobs
* ``plans``      whole jobs of signature ``(spark, root) -> DataFrame`` that read
                 the tables under ``root`` and, where the job writes a table,
                 write it under the session's shared checkpoint folder
* ``streaming``  Structured Streaming jobs over the listing change feed
"""

__version__ = "0.1.3"
