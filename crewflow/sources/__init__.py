"""Table schemas, readers, writers and JSON payload codecs."""

from crewflow.sources.tables import SCHEMAS, Tables, read_stream, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_stream", "read_table", "table_path"]
