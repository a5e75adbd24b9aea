"""Output storage with idempotent writes to any Hadoop-compatible file system."""
