"""Operators of a text-corpus pipeline: counting, cleaning, deduplicating, scoring and packing documents.

Every operator takes a DataFrame of documents and returns a DataFrame; work is split over
Spark partitions, and Python helpers see one Arrow batch at a time.
"""
