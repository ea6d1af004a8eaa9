"""Jobs of the feed: enrichment, data quality, dimensions, delivery and audience reports.

Every job takes a ``SparkSession`` and a source (a root folder or an
``adstar.sources.Tables`` catalog) and returns a DataFrame; jobs that maintain tables
also write them.
"""
