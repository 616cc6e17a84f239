"""Structured Streaming jobs that update tables incrementally as files, runs and positions arrive.

Arbitrarily late data must still be processed, so no job uses a watermark. Without one, state that grows
over time would never be evicted from Spark's state store. The jobs keep that state in their own tables
instead, and each micro-batch rewrites only the affected weekly partitions.
"""
