"""Structured Streaming jobs that update tables incrementally.

Records and their duplicates can arrive arbitrarily late and must still be counted exactly once, so no watermark
could safely evict operator state. The jobs instead store their state in date-partitioned tables, where partitions
unaffected by a micro-batch add no processing cost.
"""
