"""Table sources (declared schemas, readers, label request decoding) and report sinks."""

from niaga.sources.schemas import TABLE_SCHEMAS
from niaga.sources.tables import SchemaMismatch, Tables, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "SchemaMismatch", "Tables", "read_table", "table_path"]
