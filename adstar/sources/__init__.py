"""Readers and writers for ad-server deliveries: stacked Parquet tables, per-delivery CSV
folders in the feed's layout, and day-partitioned Parquet outputs."""

from adstar.sources.tables import Tables, catalog

__all__ = ["Tables", "catalog"]
