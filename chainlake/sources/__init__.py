"""Readers for the input tables, execution objects, raw logs and DDL files."""
