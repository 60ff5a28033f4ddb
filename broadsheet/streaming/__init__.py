"""Structured Streaming jobs.

No job uses a watermark. Late data is always processed, so results don't depend on arrival order,
batch sizes or restarts. Only small state lives in Spark's state store. State that grows with the
data is kept in tables, and each micro-batch reads and writes as little of them as possible.
"""
