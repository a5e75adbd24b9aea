"""Turn blockchain blocks, transactions and event payloads into typed tables with PySpark."""

__version__ = "0.1.0"
