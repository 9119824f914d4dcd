"""Streaming jobs.

Cost data arrives hours or days late and must never be dropped, so these jobs do not set a watermark. The resulting
unbounded state is kept in time-partitioned tables instead of Spark's state store, and each micro-batch reads and
rewrites only the affected partitions.
"""
