"""Structured Streaming jobs over impression deliveries arriving as files.

Every job checkpoints to a location under the session's checkpoint directory and writes
through a sink that tolerates replays (the Parquet file sink's commit log, or
batch-numbered folders written in overwrite mode), so a stopped and restarted query
loses and repeats no row.
"""
