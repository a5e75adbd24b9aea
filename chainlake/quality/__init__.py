"""Data quality checks for the chain, the archive and the event schemas."""
