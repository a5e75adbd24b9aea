"""Structured Streaming jobs.

Blocks can arrive days late and must still be processed, so by default there is no watermark and
state grows with the data. Sums use Spark's state store (RocksDB on a cluster). Joins and distinct
counts maintain their own state tables; see ``memory``. Jobs that accept a ``lateness`` drop rows
beyond that threshold. The state store then evicts expired state, and the state tables skip it.
"""
