"""Readers for the source tables."""

from agora.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
