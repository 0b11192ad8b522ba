"""Readers: the project's tables and the parsers that turn raw lines into rows."""

from viewlens.sources.tables import read_table, TABLES

__all__ = ["read_table", "TABLES"]
