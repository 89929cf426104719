"""Structured Streaming jobs that incrementally process a growing table.

Each job processes the data that arrived since its last run with the same output directory and
returns the cumulative result, or keeps running if given a `poll` interval. No job uses a
watermark, so late data is never dropped.
"""
