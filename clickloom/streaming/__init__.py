"""Structured Streaming versions of the migration and its monitors, over incoming raw files.

Rows arrive weeks late and device clocks are skewed by years, so any watermark would drop valid events. Unbounded
state is therefore kept in the table that each micro-batch updates, not in Spark's state store.
"""
