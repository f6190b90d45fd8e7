"""Structured Streaming jobs that incrementally update tables.

Corrections can arrive weeks late and must still be applied, which rules out a watermark. Without one,
Spark's state store would grow unbounded. The jobs keep their state in partitioned tables instead, where
old partitions add no processing cost until they receive late data.
"""
