"""Sources and sinks: validated reads of the source tables, month-partitioned
mart tables, and streaming file sources."""

from admarts.sources.tables import SchemaMismatch, Sources, load_sources, read_table

__all__ = ["SchemaMismatch", "Sources", "load_sources", "read_table"]
