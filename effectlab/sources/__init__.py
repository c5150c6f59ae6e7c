"""Source tables: declared schemas and checked readers."""

from effectlab.sources.readers import (SchemaMismatch, check_schema, read_csv_table,
                                       read_parquet_table, read_source, source_path)
from effectlab.sources.schemas import SOURCES, SPREAD_MEASURES

__all__ = ["SOURCES", "SPREAD_MEASURES", "SchemaMismatch", "check_schema", "read_csv_table",
           "read_parquet_table", "read_source", "source_path"]
