"""Structured Streaming flows that keep tables and models current as ratings and requests arrive.

No flow sets a watermark: a late rating counts in its own month and a repeat is recognised however late it comes.
No flow joins within a stateful query, because only stateless ones get their skewed partitions split.
"""
