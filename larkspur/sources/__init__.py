"""Table sources and sinks."""

from larkspur.sources.tables import read_table

__all__ = ["read_table"]
