"""Sources and sinks: typed extract loaders, submission landing and CSV files."""

from propensity.sources.tables import SCHEMAS, read_table, read_typed, typed

__all__ = ["SCHEMAS", "read_table", "read_typed", "typed"]
