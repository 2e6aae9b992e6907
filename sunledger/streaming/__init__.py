"""Structured Streaming jobs that incrementally update stored tables.

Most rows can be duplicated or corrected weeks later, and this late data must
still be processed, so no watermark can safely expire their state. State is
therefore kept in date-partitioned tables instead of the state store. Each
micro-batch reads only the dates it affects and writes only the rows it changes.
All sinks are idempotent, so replaying a batch is safe.
"""
