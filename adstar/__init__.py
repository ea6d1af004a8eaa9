"""adstar: star-schema enrichment and delivery analytics for ad-server impression logs on Spark.

The package turns daily ad-server deliveries (an impression fact table plus eleven
id-to-name lookup snapshots per client and day) into analysis-ready tables, and runs
the delivery, audience, data-quality and streaming jobs a data team builds on them.
Everything is expressed with the DataFrame API so that Catalyst plans the work.
"""

__all__ = ["schemas"]
