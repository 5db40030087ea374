"""Sources and sinks: raw table loading, CSV exchange and versioned publishing."""

from marketlens.sources.tables import (RAW_SCHEMAS, RAW_TABLES, load_sources,
                                       read_raw_table)

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "load_sources", "read_raw_table"]
